"""Text rules of the account pages and the warehouse's collation.

The sign-up and login pages trim input of blanks and control characters at
both ends and compare e-mails the way the warehouse collation does.  The
collation used here is defined as: two texts are equal when they are equal
after Unicode compatibility decomposition (NFKD), removal of combining marks
and case folding.  Spark has no Unicode normalisation function, so the key is
computed by a vectorised (Arrow) pandas UDF.  Jobs that group by such a key
first aggregate on the stored spelling and apply the UDF to the distinct
spellings only, which keeps Python off the hot path.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Executors run the key function without importing this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters removed from both ends of form input: space, tab, line feed,
# carriage return, NUL and vertical tab.
FORM_TRIM_CHARS = " \t\n\r\x00\x0b"

# Whole-value e-mail syntax accepted by the sign-up form.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+$"
# The same pattern for Java regular expressions (Spark's rlike): Java's "$"
# also matches before a final line terminator (LF, NEL, U+2028, ...), so the
# end anchor is "\z" to match the whole value only.
EMAIL_PATTERN_JAVA = EMAIL_PATTERN[:-1] + r"\z"

# Longest display name the sign-up form accepts, in Unicode code points.
MAX_NAME_CHARS = 100


def form_trim(col: Column | str) -> Column:
    """Trim form input from both ends with the form's character set."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(FORM_TRIM_CHARS))


def fold_text(value: str | None) -> str | None:
    """Collation key of one text: NFKD, combining marks (general category M:
    Mn, Mc, Me) removed, case folded."""
    if value is None:
        return None
    if value.isascii():
        return value.lower()
    decomposed = unicodedata.normalize("NFKD", value)
    stripped = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return stripped.casefold()


@pandas_udf(StringType())
def collation_key(values: pd.Series) -> pd.Series:
    """Vectorised collation key; null stays null."""
    return values.map(fold_text, na_action="ignore")


def email_is_valid(col: Column | str) -> Column:
    """True when the whole value matches ``EMAIL_PATTERN``."""
    col = F.col(col) if isinstance(col, str) else col
    return col.rlike(EMAIL_PATTERN_JAVA)


def display_label(name: Column | str, email: Column | str) -> Column:
    """The name a page shows: the display name, or the e-mail when the name is
    null, empty or exactly ``'0'`` (the page treats all three as no name)."""
    name = F.col(name) if isinstance(name, str) else name
    email = F.col(email) if isinstance(email, str) else email
    return F.when(name.isNull() | name.isin("", "0"), email).otherwise(name)
