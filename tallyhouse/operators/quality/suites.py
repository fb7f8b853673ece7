"""Evaluate check suites with one aggregation per table, batching drift checks across all tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.functions.text import format_fixed_point, format_fraction
from tallyhouse.functions.times import utc
from tallyhouse.operators.frames import create_local_df, union_tables
from tallyhouse.operators.quality import drift, wording
from tallyhouse.operators.quality.checks import (
    BUILT_IN_CHECK_TYPES,
    CheckType,
    MissingColumn,
    Settings,
    Target,
    Verdict,
)
from tallyhouse.operators.quality.samples import sample
from tallyhouse.operators.quality.scoring import DEFAULT_SEVERITY, normalized

DRIFT_CHECK = "drift_check"
DEFAULT_TIMESTAMP_COLUMN = "created_at"

_CHECK_KEY_FIELDS = "table_name string, check_no int, check_name string, column_name string, severity string"
RESULTS_SCHEMA = f"{_CHECK_KEY_FIELDS}, passed boolean, score double, detail string"


@dataclass(frozen=True)
class Suite:
    """An ordered list of checks for a table. Each is a mapping with a ``type`` and that type's settings."""

    table: str
    checks: Sequence[Settings]

    @classmethod
    def of(cls, config: object, origin: str = "The suite") -> Suite:
        """Validate a suite config and apply its ``schema`` and ``timestamp_column`` as defaults for its checks."""
        if not isinstance(config, Mapping) or not config.get("table"):
            raise ValueError(f"{origin} must be a mapping that names a table")
        defaults = {
            "schema_check": {"columns": config.get("schema"), "severity": "critical"},
            "freshness_check": {
                "column": config.get("timestamp_column") or DEFAULT_TIMESTAMP_COLUMN
            },
        }
        checks = config.get("checks") or ()
        return cls(
            config["table"],
            [{**defaults.get(check.get("type"), {}), **check} for check in checks],
        )


class _CheckKey(NamedTuple):
    """The fields that identify a check in the results."""

    table_name: str
    check_no: int
    check_name: str
    column_name: str
    severity: str

    @classmethod
    def of(cls, table: str, check_no: int, settings: Settings) -> _CheckKey:
        name, column, severity = (
            str(settings.get(key, "")) for key in ("type", "column", "severity")
        )
        return cls(table, check_no, name, column, severity)


class _DriftSource(NamedTuple):
    """The source of a drift check's baseline or current sample: a table column or an inline list of numbers."""

    table: str | None = None
    column: str = "value"
    listed: tuple[float, ...] = ()

    @classmethod
    def of_baseline(cls, settings: Settings) -> _DriftSource:
        if settings.get("baseline"):
            return cls(listed=tuple(map(float, settings["baseline"])))
        if "baseline_table" not in settings:
            raise ValueError(
                f"The drift check on {settings['column']!r} needs a baseline list or a baseline_table"
            )
        return cls(
            settings["baseline_table"],
            settings.get("baseline_column", settings["column"]),
        )

    def sample(
        self, spark: SparkSession, read_table: Callable[[str], DataFrame]
    ) -> DataFrame:
        df = (
            create_local_df(spark, zip(self.listed), "value double")
            if self.listed
            else read_table(self.table)
        )
        return sample(df, self.column)


def evaluate_suites(
    spark: SparkSession,
    suites: Iterable[Suite],
    read_table: Callable[[str], DataFrame],
    now: datetime | str,
    check_types: Mapping[str, CheckType] | None = None,
) -> DataFrame:
    """Return one row per check, with the ``RESULTS_SCHEMA`` columns and any metrics the checks report.

    ``check_types`` registers additional check types by name. An unknown type or a missing column produces a
    failed result and does not stop the run. Tables are read in name order.
    """
    registry = {**BUILT_IN_CHECK_TYPES, **(check_types or {})}
    result_dfs = [create_local_df(spark, [], RESULTS_SCHEMA)]
    drift_checks_by_bins = defaultdict(list)
    for suite in sorted(suites, key=lambda suite: suite.table):
        df = read_table(suite.table)
        check_results, drift_checks = _bind_checks(
            suite, Target(suite.table, df.schema, utc(now)), registry
        )
        if check_results:
            result_dfs.append(_evaluate_aggregate_checks(df, check_results))
        for check_key, settings in drift_checks:
            drift_checks_by_bins[int(settings.get("bins", drift.DEFAULT_BINS))].append(
                (check_key, settings)
            )
    result_dfs.extend(
        _evaluate_drift_checks(spark, checks, bins, read_table)
        for bins, checks in drift_checks_by_bins.items()
    )
    return normalized(union_tables(result_dfs, fill=True))


def resolve_baseline_sample(
    spark: SparkSession, settings: Settings, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Load a drift baseline from a non-empty ``baseline`` list, falling back to a column of ``baseline_table``.

    ``baseline_column`` selects that column and defaults to the checked column. The run fails if the column is missing.
    """
    return _DriftSource.of_baseline(settings).sample(spark, read_table)


def _bind_checks(
    suite: Suite, table: Target, registry: Mapping[str, CheckType]
) -> tuple[dict[_CheckKey, Verdict], list[tuple[_CheckKey, Settings]]]:
    """Build each check's ``Verdict``. Drift checks need more than an aggregation and are returned separately."""
    check_results, drift_checks = {}, []
    for check_no, settings in enumerate(suite.checks, 1):
        check_key = _CheckKey.of(suite.table, check_no, settings)
        try:
            if check_key.check_name in registry:
                check_results[check_key] = registry[check_key.check_name](
                    table, settings
                )
            elif check_key.check_name == DRIFT_CHECK:
                table.require(settings["column"])
                drift_checks.append((check_key, settings))
            else:
                unknown_type_result = Verdict(
                    0.0,
                    wording.UNKNOWN_CHECK_TYPE_MSG.format(name=check_key.check_name),
                )
                check_results[check_key._replace(severity=DEFAULT_SEVERITY)] = (
                    unknown_type_result
                )
        except MissingColumn as exc:
            check_results[check_key] = Verdict(0.0, str(exc))
        except KeyError as key_error:
            raise ValueError(
                f"Check {check_no} of table {suite.table!r} lacks the setting {key_error}"
            ) from key_error
    return check_results, drift_checks


def _evaluate_aggregate_checks(
    df: DataFrame, check_results: Mapping[_CheckKey, Verdict]
) -> DataFrame:
    """Evaluate all of a table's aggregate checks in a single scan of the columns they reference."""
    metric_names = list(
        dict.fromkeys(
            name for result in check_results.values() for name in result.figures
        )
    )

    def build_result_struct(check_key: _CheckKey, result: Verdict) -> Column:
        score = nan_to_null(F.lit(result.score).cast("double"))
        passed = score >= 1 if result.passed is None else result.passed
        fields = {
            **check_key._asdict(),
            "passed": F.coalesce(F.lit(passed), F.lit(False)),
            "score": score,
            "detail": result.detail,
            **{name: result.figures.get(name) for name in metric_names},
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    results_col = F.array(
        *(build_result_struct(*entry) for entry in check_results.items())
    ).alias("results")
    return df.agg(results_col, F.count("*").alias("n_rows")).select(
        F.inline("results"), "n_rows"
    )


def _evaluate_drift_checks(
    spark: SparkSession,
    checks: Sequence[tuple[_CheckKey, Settings]],
    bins: int,
    read_table: Callable[[str], DataFrame],
) -> DataFrame:
    """Score each drift check as 1 - PSI; pass if the PSI is at most ``threshold`` (default 0.2). KS is informational."""
    check_rows = []
    stack_rows_by_source = defaultdict(list)
    for case_no, (check_key, settings) in enumerate(checks):
        threshold = float(settings.get("threshold", drift.PSI_THRESHOLD))
        check_rows.append((case_no, *check_key, threshold, f"{threshold:.4f}"))
        stack_rows_by_source[_DriftSource.of_baseline(settings)].append(
            f"{case_no}, count, 0L"
        )
        stack_rows_by_source[
            _DriftSource(check_key.table_name, check_key.column_name)
        ].append(f"{case_no}, 0L, count")

    # Scan and aggregate each source once, no matter how many checks use it as a baseline or current sample.
    value_count_dfs = (
        source.sample(spark, read_table)
        .groupBy("value")
        .count()
        .selectExpr(
            "value",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) as (case_no, n_baseline, n_current)",
        )
        for source, stack_rows in stack_rows_by_source.items()
    )
    stats_df = drift.compute_drift_from_counts(
        union_tables(value_count_dfs), ["case_no"], bins
    )
    checks_df = create_local_df(
        spark,
        check_rows,
        f"case_no int, {_CHECK_KEY_FIELDS}, threshold double, threshold_text string",
    )
    message = F.format_string(
        wording.DRIFT_CHECK_MSG.format(bins=bins),
        format_fixed_point(F.col("psi")),
        "threshold_text",
        format_fraction(F.col("ks")),
        "n_baseline",
        "n_current",
    )
    has_both_samples = F.expr("n_baseline > 0 and n_current > 0")
    result_cols = {
        "passed": F.expr("psi <= threshold") | ~has_both_samples,
        "score": F.expr("1 - psi"),
        "detail": F.when(has_both_samples, message).otherwise(
            wording.DRIFT_NO_VALUES_MSG
        ),
    }
    results_df = drift.fill_missing_groups(stats_df, checks_df).withColumns(result_cols)
    return results_df.drop("case_no", "threshold", "threshold_text")
