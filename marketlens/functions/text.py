"""Title text rules."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python code of this module runs on executors; ship it with the task so they
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PREFIX_LENGTH = 15


def title_prefix(title: Column, length: int = PREFIX_LENGTH) -> Column:
    """First ``length`` code points of the title exactly as stored; NULL stays NULL."""
    return F.substring(title, 1, length)


def case_accent_key(text: Column) -> Column:
    """Grouping key under which texts differing only in case or accents are equal.

    Uses the Unicode root collation at primary strength (case and accent
    insensitive). That collation also equates a no-break space with a space,
    so the sequence of white space characters is added to keep those apart.
    """
    return F.struct(
        F.collate(text, "UNICODE_CI_AI").alias("letters"),
        F.regexp_replace(text, r"[^\s\p{Z}]", "").alias("spaces"),
    )


_SPACE_RUN = re.compile(r"\s+")


def _normalise(value):
    if value is None:
        return None
    folded = unicodedata.normalize("NFKC", value).lower()
    return _SPACE_RUN.sub(" ", folded).strip()


def _normalise_batch(titles: pd.Series) -> pd.Series:
    return titles.map(_normalise)


# NFKC, lower-case, every run of white space to one space, trimmed. Spark SQL
# has no Unicode normalisation, so this is an Arrow-batched helper; callers
# apply it to distinct titles only. It is declared non-deterministic so the
# optimizer keeps a distinct placed below it instead of merging it away and
# running Python on every row.
normalise_title = F.pandas_udf(_normalise_batch, T.StringType()).asNondeterministic()
