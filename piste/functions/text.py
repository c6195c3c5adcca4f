"""Unicode forms of text for comparison, as Arrow-batched pandas UDFs.

Spark has no Unicode normalisation function, so these are the only Python steps
of the batch jobs on rental tables. The module is pickled by value, so executors need nothing
installed beyond pandas to run it.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fold(value: str) -> str:
    decomposed = unicodedata.normalize("NFD", value)
    stripped = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return stripped.lower().rstrip(" ")


def _fold_series(values: pd.Series) -> pd.Series:
    return values.map(_fold, na_action="ignore")


def _plain_series(values: pd.Series) -> pd.Series:
    return values.map(lambda value: unicodedata.normalize("NFC", value.lower()), na_action="ignore")


cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Canonical decomposition, combining marks removed, lower case, trailing blanks removed.
fold_text = F.pandas_udf(_fold_series, T.StringType())

# Lower case, with accented letters in composed form.
plain_text = F.pandas_udf(_plain_series, T.StringType())
