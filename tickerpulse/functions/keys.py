"""The two identity hashes of a stored article row.

NewsID identifies a (ticker, URL, time) triple; ArticleKey identifies one story that may be
published at several URLs. Both are lower-case hex SHA-256 digests of three parts joined by a
vertical bar, with null parts hashed as empty strings. Times are hashed as raw text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerpulse.functions.text import col_of, strip


def _digest(*parts: Column) -> Column:
    # Coalesce first: concat_ws would otherwise drop the separator of a null part.
    return F.sha2(F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts]), 256)


def news_id(ticker: Column | str, url: Column | str, published_at: Column | str) -> Column:
    """sha256(upper(Ticker) | strip(url) | strip(publishedAt)); the ticker is not stripped."""
    return _digest(F.upper(col_of(ticker)), strip(url), strip(published_at))


def article_key(ticker: Column | str, title: Column | str, published_at: Column | str) -> Column:
    """sha256(strip(upper(Ticker)) | lower(strip(title)) | strip(publishedAt))."""
    return _digest(strip(F.upper(col_of(ticker))), F.lower(strip(title)), strip(published_at))
