"""Filter film permits and parse their time intervals and reserved street segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, size, split, trim

from geopanel.functions.clock import date_literal, date_range
from geopanel.functions.columns import evaluate_once, named_exprs
from geopanel.functions.parsing import collapse_whitespace, wall_clock
from geopanel.study import Study


def has_valid_times() -> Column:
    """Return a predicate that checks whether both the start and end timestamps can be parsed."""
    return isnotnull(wall_clock("startdatetime")) & isnotnull(wall_clock("enddatetime"))


def study_tests(study: Study) -> dict[str, Column]:
    """Return the ordered filters that a raw permit must pass, keyed by rejection reason."""
    return {
        "bad_time": has_valid_times(),
        "outside_window": F.expr(
            f"startdatetime >= '{study.start}' AND enddatetime < '{study.day_after}'"
        ),
    }


def in_study(raw_permits: DataFrame, study: Study) -> DataFrame:
    """Return permits entirely within the study window, unchanged and including duplicates."""
    return raw_permits.filter(study_tests(study)["outside_window"]).filter(
        has_valid_times()
    )


def filter_overlapping_study(raw_permits: DataFrame, study: Study) -> DataFrame:
    """Return permits that fully or partially overlap the study window."""
    overlapping = raw_permits.filter(
        f"startdatetime < '{study.day_after}' AND enddatetime >= '{study.start}'"
    )
    return overlapping.filter(has_valid_times())


def parse_intervals(permits: DataFrame) -> DataFrame:
    """Add ``start_time``, ``end_time``, ``items`` and ``segment_count``; skip null ``parkingheld``.

    ``items`` holds the comma-separated values of ``parkingheld``, including blanks and duplicates.
    """
    items = split(trim(collapse_whitespace("parkingheld")), " ?, ?")
    return (
        permits.filter("parkingheld IS NOT NULL")
        .withColumn("items", evaluate_once(items))
        .withColumns(
            {
                "start_time": wall_clock("startdatetime"),
                "end_time": wall_clock("enddatetime"),
                "segment_count": size("items"),
            }
        )
        .drop("parkingheld")
    )


def segments(permit_intervals: DataFrame, strict: bool = False) -> DataFrame:
    """Explode permit items into rows and parse each as ``MAIN between FROM and TO``.

    Both keywords are lower-case substrings that must occur once, so ``A between Grand St and B``
    is not ``parsed`` and has null street names. In strict mode such an item fails the job.
    """
    main_street, cross_streets, has_one_between = _build_split_exprs(
        "segment", "between"
    )
    from_street, to_street, has_one_and = _build_split_exprs(cross_streets, "and")
    parsed_expr = f"{has_one_between} AND {has_one_and}"
    if strict:
        message = "concat('unreadable segment ', segment_no, ' of row ', row_id, ': ', segment)"
        parsed_expr = f"if({parsed_expr}, true, raise_error({message}))"
    part_exprs = {
        "main_street": main_street,
        "from_street": from_street,
        "to_street": to_street,
    }
    street_exprs = {
        name: f"if(parsed, trim({expr}), NULL)" for name, expr in part_exprs.items()
    }
    return (
        permit_intervals.selectExpr("*", "posexplode(items) AS (_place, segment)")
        .selectExpr("*", "_place + 1 AS segment_no")
        .withColumn("parsed", evaluate_once(F.expr(parsed_expr)))
        .select("*", *named_exprs(**street_exprs))
        .drop("items", "_place")
    )


def shooting_days(geocoded_permits: DataFrame, study: Study) -> DataFrame:
    """Explode each interval into one row per ``date``, inclusive, clipped to the study window."""
    start_date = f"greatest(to_date(start_time), {date_literal(study.start)})"
    end_date = f"least(to_date(end_time), {date_literal(study.end)})"
    return geocoded_permits.selectExpr(
        "*", f"explode({date_range(start_date, end_date)}) AS date"
    )


def _build_split_exprs(text_expr: str, keyword: str) -> tuple[str, str, str]:
    """Build SQL for the text before and after ``keyword``, and whether it occurs exactly once."""
    before, after = (
        f"substring_index({text_expr}, '{keyword}', {side})" for side in (1, -1)
    )
    occurs_once = f"octet_length({before}) + {len(keyword)} + octet_length({after}) = octet_length({text_expr})"
    return before, after, occurs_once
