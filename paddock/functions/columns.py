"""Column-level functions: name building, time parsing, text-to-milliseconds."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wall-clock pattern of a race start built from the date and time texts.
RACE_TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Lap and session times: minutes (one or more digits), two-digit seconds below 60,
# three-digit thousandths, e.g. 1:31.250 or 101:02.003.
LAP_TIME_REGEX = r"^(\d+):([0-5]\d)\.(\d{3})\z"
# Pit durations come in two forms: seconds with thousandths (22.125), or
# minutes:seconds with thousandths (1:02.500).
DURATION_SECONDS_REGEX = r"^(\d+)\.(\d{3})\z"
DURATION_MINUTES_REGEX = r"^(\d+):(\d{2})\.(\d{3})\z"


def full_name(forename: Column, surname: Column) -> Column:
    """Forename, one space, surname; NULL when either part is NULL (plain concat,
    not concat_ws, which would skip the NULL and keep the other part)."""
    return F.concat(forename, F.lit(" "), surname)


def race_timestamp(date: Column, time: Column) -> Column:
    """Start instant from 'yyyy-MM-dd' and 'HH:mm:ss' texts in the session time
    zone. Text that does not match the pattern exactly (such as '\\N' or 'HH:mm')
    gives NULL instead of failing the job or defaulting to midnight."""
    return F.try_to_timestamp(full_name(date, time), F.lit(RACE_TIMESTAMP_PATTERN))


def _group(text: Column, regex: str, idx: int) -> Column:
    return F.regexp_extract(text, regex, idx).try_cast("bigint")


def _minutes_ms(text: Column, regex: str) -> Column:
    """Milliseconds from the groups minutes, seconds and thousandths; NULL if they exceed a BIGINT."""
    seconds = _group(text, regex, 2) * 1000 + _group(text, regex, 3)
    return F.try_add(F.try_multiply(_group(text, regex, 1), F.lit(60000)), seconds)


def lap_time_ms(text: Column) -> Column:
    """'m:ss.SSS' lap time text to milliseconds (BIGINT); NULL for other text."""
    return F.when(text.rlike(LAP_TIME_REGEX), _minutes_ms(text, LAP_TIME_REGEX))


def duration_ms(text: Column) -> Column:
    """Pit duration text ('s.SSS' or 'm:ss.SSS') to milliseconds; NULL otherwise."""
    seconds = F.try_add(
        F.try_multiply(_group(text, DURATION_SECONDS_REGEX, 1), F.lit(1000)), _group(text, DURATION_SECONDS_REGEX, 2)
    )
    minutes = _minutes_ms(text, DURATION_MINUTES_REGEX)
    return F.when(text.rlike(DURATION_SECONDS_REGEX), seconds).when(
        text.rlike(DURATION_MINUTES_REGEX), minutes
    )


def tidy_text(text: Column) -> Column:
    """Trim white space at both ends, collapse inner runs to one space, and turn
    an empty result into NULL."""
    squeezed = F.regexp_replace(F.regexp_replace(text, r"(?U)^\s+|\s+\z", ""), r"(?U)\s+", " ")
    return F.when(squeezed != "", squeezed)


def _fold(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


@F.pandas_udf(T.StringType())
def fold_accents(text: pd.Series) -> pd.Series:
    """Lower-case text after Unicode compatibility decomposition with combining
    marks removed, so 'Valé' and 'VALE' fold to the same key. Spark has no
    Unicode normalisation function, so this runs as an Arrow-batched UDF."""
    return text.map(_fold, na_action="ignore")


def race_day(text: Column) -> Column:
    """'yyyy-MM-dd' date text as a DATE (NULL for other text)."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date")
