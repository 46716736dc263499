"""Title normalisation for finding variants of one book.

Spark has no Unicode normalisation function, so NFKC runs in a vectorised
pandas UDF; the rest of the key is plain string work on each value.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_title(title: Column) -> Column:
    """Title key that ignores letter case, white space and Unicode compatibility forms.

    The key is the NFKC form, lower-cased by Unicode rules, trimmed, with each
    inner run of white space replaced by one space.  The batch function is
    defined here, not at module level, so it is shipped to the executors by
    value and needs no import of this package there.
    """

    def keys(titles: pd.Series) -> pd.Series:
        import unicodedata as ud

        return titles.map(lambda t: " ".join(ud.normalize("NFKC", t).lower().split()), na_action="ignore")

    return F.pandas_udf(keys, "string")(title)
