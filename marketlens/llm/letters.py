"""Which bytes of lower-cased UTF-8 text belong to words."""

from __future__ import annotations

import numpy as np

# ASCII letters, and all bytes of non-ASCII characters.
IS_LETTER = np.zeros(256, dtype=bool)
IS_LETTER[ord("a") : ord("z") + 1] = True
IS_LETTER[128:] = True
