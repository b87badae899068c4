"""Media helpers: video ids and links, media URNs in nested documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtide.functions.keys import strip

VIDEO_ID = r"^[A-Za-z0-9_-]{11}$"
# What stands before the video id in the links of each kind.
LINK_STARTS = ("youtube.com/embed/", "youtube.com/shorts/", "youtu.be/")
WATCH_PAGE, WATCH_FIELD = "youtube.com/watch?", "v="

WATCH_URL = "https://www.youtube.com/watch?v="
EMBED_URL = "https://www.youtube.com/embed/"
THUMBNAIL_URL = ("https://img.youtube.com/vi/", "/hqdefault.jpg")


def last_id_after(text: Column, start: str) -> Column:
    """The last valid id that directly follows ``start``, else null; longer ids are cut."""
    parts = F.split(text, f"\\Q{start}\\E")
    heads = F.transform(F.slice(parts, F.lit(2), F.size(parts)), lambda part: F.left(part, F.lit(11)))
    return F.try_element_at(F.filter(heads, lambda head: head.rlike(VIDEO_ID)), F.lit(-1))


def video_id(raw: Column) -> Column:
    """The 11-character video id of a bare id or video URL, else null."""
    text = strip(raw)
    query = F.when(text.contains(WATCH_PAGE), F.substr(text, F.instr(text, WATCH_PAGE) + len(WATCH_PAGE)))
    linked = [last_id_after(query, WATCH_FIELD), *(last_id_after(text, start) for start in LINK_STARTS)]
    return F.when(text.rlike(VIDEO_ID), text).otherwise(F.coalesce(*linked))


def watch_url(vid: Column) -> Column:
    return F.concat(F.lit(WATCH_URL), vid)


def embed_url(vid: Column) -> Column:
    return F.concat(F.lit(EMBED_URL), vid)


def thumbnail_url(vid: Column) -> Column:
    return F.concat(F.lit(THUMBNAIL_URL[0]), vid, F.lit(THUMBNAIL_URL[1]))


# A whole string of a JSON text, escapes included, and the colon that makes it a key.
JSON_STRING = r'"(?:[^"\\]|\\.)*+"\s*:?'


def media_urns(doc_json: Column) -> Column:
    """Distinct trimmed ``urn:li:`` string values at any depth of a JSON document.

    The document is re-serialised from its parsed form first, so the formatting of the landed
    text does not matter.  Invalid JSON gives an empty array.
    """
    canonical = F.coalesce(F.to_json(F.try_parse_json(doc_json)), F.lit(""))
    strings = F.regexp_extract_all(canonical, F.lit(JSON_STRING), F.lit(0))
    values = F.filter(strings, lambda s: s.endswith('"') & s.contains("urn:li:"))
    texts = F.transform(values, lambda s: strip(F.try_variant_get(F.try_parse_json(s), "$", "string")))
    return F.array_distinct(F.filter(texts, lambda t: t.startswith("urn:li:")))


def urn_kind(urn: Column) -> Column:
    """``video`` or ``image`` for a media URN, null for other URNs."""
    low = F.lower(urn)
    return (F.when(low.contains(":video:"), F.lit("video"))
            .when(low.contains(":image:") | low.contains(":digitalmediaasset:"), F.lit("image")))


def urn_type(urn: Column) -> Column:
    """The URN's type segment: between ``urn:li:`` and the last ``:``."""
    return F.regexp_extract(urn, r"^urn:li:(.*):[^:]*$", 1)
