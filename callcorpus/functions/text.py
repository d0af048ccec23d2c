"""String expressions: Unicode trimming, blank tests, words and quarter file names."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode white space (including no-break space) plus the ASCII separators Python also strips.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# A quarter file name such as q3-2024.md, matched case-insensitively and in full.
QUARTER_FILE_PATTERN = r"(?i)^q([1-4])-([0-9]{4})\.md$"

# A period inside a transcript URL: q or Q, one ASCII digit, '-', four ASCII digits.
URL_PERIOD_PATTERN = r"[qQ][0-9]-[0-9]{4}"
FALLBACK_PERIOD = "article_body_only"

# A word is a maximal run of Unicode letters.
WORD_PATTERN = r"\p{L}+"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space, no-break space included."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """True when the value is null or only white space."""
    c = col(c)
    return c.isNull() | (trim_unicode(c) == "")


def quarter_of_file(file: Column | str) -> tuple[Column, Column]:
    """(year, quarter) of a quarter file name, both null when the name does not match."""
    file = col(file)
    matches = file.rlike(QUARTER_FILE_PATTERN)
    year = F.when(matches, F.regexp_extract(file, QUARTER_FILE_PATTERN, 2).cast("int"))
    quarter = F.when(matches, F.regexp_extract(file, QUARTER_FILE_PATTERN, 1).cast("int"))
    return year, quarter


def url_period(url: Column | str) -> Column:
    """The first period in a URL with its case kept, else the fallback period."""
    found = F.regexp_extract(col(url), URL_PERIOD_PATTERN, 0)
    return F.when(found == "", F.lit(FALLBACK_PERIOD)).otherwise(found)


def words(text: Column | str) -> Column:
    """Lower-cased words of a text, in order, as an array."""
    return F.transform(F.regexp_extract_all(col(text), F.lit(WORD_PATTERN), F.lit(0)), lambda w: F.lower(w))


def word_counts(text: Column | str) -> Column:
    """The different words of a text with how often each occurs, as an array of (term, n) in the order of the words.

    Sorted words are cut where the next word starts. A one-element ``transform`` binds an array, so it is built once.
    """
    def from_sorted(w: Column) -> Column:
        starts = F.filter(F.transform(w, lambda t, i: F.when(F.coalesce(F.get(w, i - 1) != t, F.lit(True)), i)), lambda i: i.isNotNull())
        return F.transform(F.array(starts), lambda s: F.transform(s, lambda at, i: F.struct(
            F.get(w, at).alias("term"), (F.coalesce(F.get(s, i + 1), F.size(w)) - at).cast("long").alias("n"))))[0]
    return F.transform(F.array(F.sort_array(words(text))), from_sorted)[0]


def piece_count(links: Column | str) -> Column:
    """Number of ';'-separated pieces of a packed link string, 0 when null or empty."""
    links = col(links)
    return F.when(links.isNull() | (links == ""), F.lit(0)).otherwise(F.size(F.split(links, ";", -1)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(col(ts), F.current_timezone()))


def utc_minute(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC minute."""
    return F.date_trunc("minute", col(ts))
