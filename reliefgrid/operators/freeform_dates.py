"""Parse free-form dates: ranges, month-only or year-only values, and dates without a year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefgrid.functions.dates import MONTH_NAMES, parse_date
from reliefgrid.functions.text import empty_to_null, normalize_whitespace
from reliefgrid.operators.lookup import Lookup
from reliefgrid.settings import DEFAULT_SETTINGS, Settings
from reliefgrid.workspace import materialize

_MONTHS = [name.lower() for name in MONTH_NAMES]
_MONTH_ABBREVIATIONS = [month[:3] for month in _MONTHS]

_DATE_FIELDS = ("year", "month", "day")
_PART_PATTERNS = {
    "Y": r"(?<year>(?:19|20)\d\d)",
    "YY": r"(?<year>(?:19|20)?\d\d)",
    "M": r"(?<month>0?[1-9]|1[0-2])",
    "N": f"(?<month>{'|'.join([*_MONTHS, 'sept', *_MONTH_ABBREVIATIONS])})",
    "D": r"(?<day>0?[1-9]|[12]\d|3[01])",
    "_": r"[ ,./-]+",
}

# Full and partial date patterns. The first match wins, so ambiguous dates parse as month-first.
_DATE_PATTERNS = (
    "{Y}{_}{M}{_}{D}",
    "{Y}{_}{N}{_}{D}",
    r"{Y}(?<month>\d\d)(?<day>\d\d)",
    r"{M}(?<mark>[./-]){D}\k<mark>{YY}",
    r"{D}(?<mark>[./-]){M}\k<mark>{YY}",
    r"{D}(?<mark>[ ./-]){N}\k<mark>{YY}",
    "{N}{_}{D}{_}{Y}",
    "{D}{_}{N}{_}{Y}",
    "{N}{_}{Y}",
    "{M}{_}{Y}",
    "{Y}{_}{M}",
    "{N}{_}{D}",
    "{D}{_}{N}",
    "{M}/{D}",
    "{D}/{M}",
    "{Y}",
    "{N}",
)

# A range endpoint may omit the month, as in 'Nov 3-5, 2025' or '3 to 5 Nov'.
_RANGE_END_PATTERNS = ("{D}", "{D}[ ,]+{Y}", *_DATE_PATTERNS)
_RANGE_SEPARATOR = r" (?:to|until|through|and|-) | ?[–—&] ?|(?<=^[^-]{1,40})-(?=[^-]+$)"

# Weekdays, ordinal suffixes, filler words, times of day and trailing punctuation.
_NOISE_PATTERN = (
    r"\b(?:mon|tues?|wed(?:nes)?|thu(?:rs)?|fri|sat(?:ur)?|sun)(?:day)?\b[.,]?"
    r"|(?<=\d)(?:st|nd|rd|th)\b|\b(?:of|from|on)\b"
    r"|[ t]\d\d?:\d\d(?::\d\d(?:\.\d+)?)? ?(?:[ap]m|z)?|[.,]\s*$"
)


def _extract_date_parts(text: Column, templates: tuple[str, ...]) -> Column:
    """Extract 'year|month|day' using the first matching template, leaving missing parts empty."""
    extractions = []
    for template in templates:
        pattern = f"^{template.format(**_PART_PATTERNS)}$"
        replacement = "|".join(
            f"${{{part}}}" if f"<{part}>" in pattern else "" for part in _DATE_FIELDS
        )
        extractions.append(
            F.when(text.rlike(pattern), F.regexp_replace(text, pattern, replacement))
        )
    return F.coalesce(*extractions)


def _split_date_parts(col_name: str) -> dict[str, Column]:
    """Split a 'year|month|day' column into integer ``<col_name>_year``, ``_month`` and ``_day``."""
    year, month, day = (
        empty_to_null(F.get(F.split(col_name, r"\|"), i)) for i in range(3)
    )
    month_from_name = F.array_position(
        F.lit(_MONTH_ABBREVIATIONS), F.left(month, F.lit(3))
    ).cast("int")
    return {
        f"{col_name}_year": F.lpad(year, 4, "20").cast("int"),
        f"{col_name}_month": F.coalesce(month.try_cast("int"), month_from_name),
        f"{col_name}_day": day.cast("int"),
    }


def _parse_date_texts(texts_df: DataFrame, settings: Settings) -> DataFrame:
    """Parse each ``date_text`` into the explicit year, month and day of its start and end."""
    text = F.col("text")
    endpoints = F.split("text", _RANGE_SEPARATOR, 2)
    excel_serial = F.when(
        text.rlike(r"^[3-6]\d{4}(?:\.\d+)?$"), F.left(text, F.lit(5)).cast("int")
    )
    exact_date = F.coalesce(
        parse_date("date_text", settings.date_formats).cast("date"),
        F.date_add(F.lit("1899-12-30").cast("date"), excel_serial),
    )
    single_date_parts = F.coalesce(
        F.translate(exact_date.cast("string"), "-", "|"),
        _extract_date_parts(text, _DATE_PATTERNS),
    )
    endpoint_parts = F.transform(
        endpoints,
        lambda endpoint: _extract_date_parts(F.trim(endpoint), _RANGE_END_PATTERNS),
    )
    start_parts, end_parts = (F.coalesce("whole", F.get("sides", i)) for i in range(2))
    parsed_df = materialize(
        texts_df.withColumn(
            "text",
            normalize_whitespace(
                F.regexp_replace(F.lower("date_text"), _NOISE_PATTERN, "")
            ),
        )
        .withColumns({"whole": single_date_parts, "sides": endpoint_parts})
        .select("date_text", start_parts.alias("first"), end_parts.alias("last"))
    )
    return (
        parsed_df.dropna()
        .withColumns(_split_date_parts("first") | _split_date_parts("last"))
        .drop("first", "last")
    )


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, or return null if they do not form a valid date."""
    return F.try_make_timestamp_ntz(year, month, day, *[F.lit(0)] * 3).cast("date")


def _modal_month_per_sheet(parsed_df: DataFrame) -> DataFrame:
    """Return each sheet's most frequent explicit start month, encoded as ``year * 12 + month``."""
    return (
        parsed_df.groupBy(
            "source_id",
            (F.col("first_year") * 12 + F.col("first_month")).alias("month"),
        )
        .agg(F.sum("count").alias("count"))
        .dropna()
        .groupBy("source_id")
        .agg(F.max_by("month", F.struct("count", "month")).alias("usual_month"))
    )


def _infer_date_span() -> dict[str, Column]:
    """Infer ``start`` and ``end`` from the parsed date parts and the sheet's modal month."""
    has_days = F.coalesce("first_day", "last_day").isNotNull()
    start_month = F.coalesce(
        "first_month", F.when(F.col("first_day") > 0, F.col("last_month"))
    )
    end_month = F.coalesce(
        "last_month", F.when(F.col("last_day") > 0, F.col("first_month"))
    )

    year_rollover = F.when(start_month > end_month, 1).otherwise(0)
    explicit_year = F.coalesce("first_year", F.col("last_year") - year_rollover)
    nearest_year = F.floor((F.col("usual_month") - start_month + 5) / 12).cast("int")
    start_year = F.coalesce(explicit_year, nearest_year)
    end_year = F.coalesce("last_year", start_year + year_rollover)

    resolved_start_month = F.coalesce(start_month, F.when(~has_days, 1))
    month_end = F.last_day(
        _try_make_date(end_year, F.coalesce(end_month, F.lit(12)), F.lit(1))
    )
    explicit_end = _try_make_date(end_year, end_month, F.col("last_day"))
    return {
        "start": _try_make_date(
            start_year, resolved_start_month, F.coalesce("first_day", F.lit(1))
        ),
        "end": F.when(F.col("last_day") > 0, explicit_end).otherwise(month_end),
        "has_days": has_days,
        "has_month": start_month.isNotNull(),
        "has_year": explicit_year.isNotNull(),
    }


def parse_freeform_dates(
    lines_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select ``source_id``, ``row_no`` and ``date_text``, then apply ``with_date_spans``."""
    return with_date_spans(
        materialize(lines_df.select("source_id", "row_no", "date_text")), settings
    )


def with_date_spans(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add the start and end dates parsed from each row's free-form ``date_text``.

    The strict date formats take precedence. A range endpoint inherits a missing month or year
    from the other endpoint. If the text has no year, the year that places it closest to the
    sheet's most frequent month is used.

    Returns:
        The input rows with ``start_date``, ``end_date``, ``date_kind`` ('day', 'range', 'month',
        'year', 'unreadable' or 'blank') and ``year_inferred``.
    """
    text_counts_df = materialize(df.groupBy("source_id", "date_text").count())
    distinct_texts_df = text_counts_df.select("date_text").distinct()
    date_parts_lookup = Lookup.build(
        _parse_date_texts(distinct_texts_df, settings), "date_text"
    )
    modal_month_lookup = Lookup.build(
        _modal_month_per_sheet(date_parts_lookup.join(text_counts_df)), "source_id"
    )
    spans_df = modal_month_lookup.join(date_parts_lookup.join(df)).withColumns(
        _infer_date_span()
    )

    start, end = F.col("start"), F.col("end")
    is_valid = F.coalesce(start <= end, F.lit(False))
    date_kind = (
        F.when(F.coalesce(normalize_whitespace("date_text"), F.lit("")) == "", "blank")
        .when(~is_valid, "unreadable")
        .when(start == end, "day")
        .when(~F.col("has_days") & (F.last_day(start) == end), "month")
        .when(~F.col("has_month") & (F.year(start) == F.year(end)), "year")
        .otherwise("range")
    )
    return spans_df.select(
        *df.columns,
        F.when(is_valid, start).alias("start_date"),
        F.when(is_valid, end).alias("end_date"),
        date_kind.alias("date_kind"),
        (is_valid & ~F.col("has_year")).alias("year_inferred"),
    )
