"""Data tests on the warehouse models: how many rows break each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.markets import market_rules


def _failures(model: DataFrame, name: str, tests: list[tuple[str, str, Column]]) -> DataFrame:
    """One row per test; a test's column is true for rows that break it. The model is read once."""
    failures = [F.count_if(F.coalesce(broken, F.lit(False))) for _, _, broken in tests]
    counted = model.agg(*[n.alias(f"t{i}") for i, n in enumerate(failures)])
    rows = [
        F.struct(
            F.lit(name).alias("model"), F.lit(column).alias("column_name"),
            F.lit(test).alias("test"), F.col(f"t{i}").alias("failures"),
        )
        for i, (column, test, _) in enumerate(tests)
    ]
    return counted.select(F.inline(F.array(*rows)))


def _repeated(model: DataFrame, name: str, column: str) -> DataFrame:
    """Rows of ``model`` whose non-null ``column`` another row has too."""
    times = model.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    repeats = F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("failures")
    return times.agg(repeats).select(
        F.lit(name).alias("model"), F.lit(column).alias("column_name"), F.lit("unique").alias("test"), "failures"
    )


def model_failures(layers: dict[str, DataFrame], markets: DataFrame) -> DataFrame:
    """(model, column_name, test, failures) for every test, also those that nothing breaks."""
    known = market_rules(markets).select("country", F.lit(True).alias("known")).distinct()
    enriched = layers["int_produtos"].join(known, "country", "left")
    column_tests = [
        ("title", "not_null", F.col("title").isNull()),
        ("currency", "not_null", F.col("currency").isNull()),
        ("price", "positive", F.col("price") <= 0),
        ("star_rating", "accepted_values", ~F.col("star_rating").isin(1, 2, 3, 4, 5)),
        ("country", "relationships", F.col("country").isNotNull() & F.col("known").isNull()),
    ]
    return reduce(DataFrame.unionByName, [
        _failures(enriched, "int_produtos", column_tests),
        _repeated(layers["mts_avaliacoes_paises"], "mts_avaliacoes_paises", "country"),
        _repeated(layers["mts_menor_preco_iphone"], "mts_menor_preco_iphone", "title_prefix"),
    ])
