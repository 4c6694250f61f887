"""Text normalization that only changes the case of ASCII letters."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host from an HTTP(S) URL; other strings yield an empty string.

    ``parse_url`` would reject the many real-world referrers with a malformed path or query.
    """
    return ascii_lower(F.regexp_extract(url, r"^(?i:https?)://([^/:?#]*)", 1))
