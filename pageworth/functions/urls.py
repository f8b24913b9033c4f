"""Extract URL paths, site sections and page ids from raw web requests."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pageworth.config import PageRule


def url_path(request: Column | str) -> Column:
    """Strip the query string and fragment from a request.

    Nothing is decoded or validated: a URL parser would reject the spaces and malformed escapes
    found in real access logs, and those views would be lost.
    """
    return F.substring_index(F.substring_index(request, "?", 1), "#", 1)


def site_section(path: Column | str) -> Column:
    """Return the first path segment, which may be empty."""
    return F.regexp_extract(path, "^/?([^/]*)", 1)


def extract_page_id(rule: PageRule, path: Column) -> Column:
    """Extract the page id by matching `rule` at the start of `path`; return null if no match.

    The id is the raw substring of the path: it keeps leading zeros and may be empty.
    """
    # With (?d), "." excludes only line feeds, as in most other regex dialects. regexp_extract_all
    # distinguishes an empty id from no match in a single regex evaluation.
    matches = F.regexp_extract_all(path, F.lit(f"(?d)^(?:{rule.pattern})"), 1)
    return F.when(path.startswith(_literal_prefix(rule.pattern)), F.get(matches, 0))


def _literal_prefix(pattern: str) -> str:
    """Return a literal prefix shared by all matches, used to skip the regex for most rows."""
    return "" if "|" in pattern else re.match(r"(?:[\w/-](?![*?{]))*", pattern).group()
