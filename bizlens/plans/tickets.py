"""Help-desk jobs: deduplication, cleaning, the service-level report and its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.operators import cleaning, service
from bizlens.session import run_dir
from bizlens.sources.csv import read_csv, write_csv
from bizlens.sources.store import replace_tables
from bizlens.sources.tables import read_table, schema_of


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticket_export")


def _cleaned(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean(cleaning.dedupe_rows(_raw(spark, root)))


def ticket_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """The raw export without exact copies."""
    return cleaning.dedupe_rows(_raw(spark, root))


def ticket_dedupe_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows read and exact copies removed."""
    return cleaning.dedupe_audit(_raw(spark, root))


def clean_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Typed, normalised tickets with resolution hours and the SLA flag."""
    return cleaning.clean_tickets(_raw(spark, root))


def ticket_summary(spark: SparkSession, root: str) -> DataFrame:
    """Nine headline service metrics over the cleaned export."""
    return service.ticket_summary(_cleaned(spark, root))


def tickets_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Closed tickets per department: count, mean hours, SLA percent, mean rating."""
    return service.tickets_by_department(_cleaned(spark, root))


def tickets_by_type(spark: SparkSession, root: str) -> DataFrame:
    """All tickets per request type with their mean rating."""
    return service.tickets_by_type(_cleaned(spark, root))


def tickets_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Tickets opened per Monday-to-Sunday week, empty weeks as zero."""
    return service.tickets_by_week(_cleaned(spark, root))


def ticket_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Tickets opened, closed and still open at the end of each day."""
    return service.ticket_backlog(_cleaned(spark, root))


def approx_median_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median resolution hours per department and overall."""
    return service.approx_median_resolution(_cleaned(spark, root))


def ticket_sla_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The service-level report: summary returned, the other tables published together.

    The cleaned tickets are built once and persisted; the
    audit counts, department, type and weekly tables are written to ``out``
    (replacing any earlier copies), and the summary is read back from there.
    """
    out = out or run_dir(spark, "ticket_sla_report")
    raw = _raw(spark, root)
    cleaned = cleaning.clean(cleaning.dedupe_rows(raw)).persist()
    replace_tables(
        {
            "audit": cleaning.dedupe_audit(raw),
            "summary": service.ticket_summary(cleaned),
            "by_department": service.tickets_by_department(cleaned),
            "by_type": service.tickets_by_type(cleaned),
            "by_week": service.tickets_by_week(cleaned),
        },
        out,
    )
    cleaned.unpersist()
    return spark.read.parquet(f"{out}/summary")


def ticket_csv_roundtrip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the raw export as CSV and read it back under the declared schema."""
    path = path or f"{run_dir(spark, 'ticket_csv_roundtrip')}/tickets_csv"
    write_csv(_raw(spark, root), path)
    return read_csv(spark, path, schema_of("ticket_export"))


# DuckDB SQL over views named as the tables, stating what each report returns.
_STRIP = r"regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def _norm(c: str) -> str:
    s = _STRIP.format(c=c)
    return f"(upper(substr({s}, 1, 1)) || lower(substr({s}, 2)))"


def _ts(c: str) -> str:
    iso = r"'^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2})$'"
    dmy = r"'^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{1,2})$'"

    def build(p, y, mo, d, h, mi):
        parts = [f"CAST(regexp_extract({c}, {p}, {i}) AS INT)" for i in (y, mo, d, h, mi)]
        text = "printf('%04d-%02d-%02d %02d:%02d:00', " + ", ".join(parts) + ")"
        return f"CASE WHEN regexp_matches({c}, {p}) THEN TRY_CAST({text} AS TIMESTAMP) END"

    return f"coalesce({build(iso, 1, 2, 3, 4, 5)}, {build(dmy, 3, 2, 1, 4, 5)})"


CLEAN_TICKETS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ticket_export),
t AS (SELECT ticket_id, {_ts('created')} AS created, {_ts('closed')} AS closed,
             {_norm('department')} AS department, type, {_norm('status')} AS status,
             CASE WHEN coalesce({_STRIP.format(c='operator')}, '') = '' THEN 'Не назначен'
                  ELSE {_STRIP.format(c='operator')} END AS operator,
             CASE WHEN regexp_full_match(rating, '[0-9]') THEN CAST(rating AS INTEGER) END AS rating
      FROM d)
SELECT *, date_diff('second', created, closed) / 3600.0 AS hours,
       coalesce(date_diff('second', created, closed) <= 86400, false) AS in_sla
FROM t
"""

TICKET_DEDUPE_SQL = "SELECT DISTINCT * FROM ticket_export"

TICKET_DEDUPE_AUDIT_SQL = """
SELECT (SELECT count(*) FROM ticket_export) AS loaded,
       (SELECT count(*) FROM ticket_export) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ticket_export)) AS removed
"""

_SEC = "date_diff('second', created, closed)"


def _even_sql(num: str, den: str, digits: int) -> str:
    """Exact half-to-even rounding of num/den in DuckDB integer arithmetic."""
    a = f"(CAST({num} AS HUGEINT) * {10 ** digits})"
    b = f"CAST({den} AS HUGEINT)"
    q = f"({a} // {b})"
    r = f"({a} % {b})"
    bump = f"(CASE WHEN 2 * {r} > {b} OR (2 * {r} = {b} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(CASE WHEN {b} = 0 THEN NULL ELSE CAST({q} + {bump} AS DOUBLE) / {10 ** digits} END)"


TICKET_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_TICKETS_SQL}),
a AS (SELECT count(*) AS total,
             count(*) FILTER (WHERE status = 'Решено') AS resolved,
             count(*) FILTER (WHERE status = 'В работе') AS in_progress,
             count(*) FILTER (WHERE status = 'Отклонено') AS rejected,
             count(hours) AS closed, sum({_SEC}) AS secs,
             median({_SEC}) AS med, count(*) FILTER (WHERE hours IS NOT NULL AND in_sla) AS sla,
             sum(rating) AS rsum, count(rating) AS rated, count(*) FILTER (WHERE rating IS NULL) AS unrated
      FROM c)
SELECT metric, value FROM (
  SELECT 1 AS k, 'total' AS metric, CAST(total AS DOUBLE) AS value FROM a UNION ALL
  SELECT 2, 'resolved', resolved FROM a UNION ALL
  SELECT 3, 'in_progress', in_progress FROM a UNION ALL
  SELECT 4, 'rejected', rejected FROM a UNION ALL
  SELECT 5, 'mean_hours', {_even_sql('secs', 'closed * 3600', 1)} FROM a UNION ALL
  SELECT 6, 'median_hours', {_even_sql('med * 2', '7200', 1)} FROM a UNION ALL
  SELECT 7, 'sla_pct', {_even_sql('sla * 100', 'closed', 1)} FROM a UNION ALL
  SELECT 8, 'mean_rating', {_even_sql('rsum', 'rated', 2)} FROM a UNION ALL
  SELECT 9, 'unrated', unrated FROM a) ORDER BY k
"""

TICKETS_BY_DEPARTMENT_SQL = f"""
WITH c AS ({CLEAN_TICKETS_SQL}),
a AS (SELECT department, count(*) AS tickets, sum({_SEC}) AS secs,
             count(*) FILTER (WHERE in_sla) AS sla, sum(rating) AS rsum, count(rating) AS rated
      FROM c WHERE hours IS NOT NULL AND department IS NOT NULL GROUP BY department)
SELECT department, tickets, {_even_sql('secs', 'tickets * 3600', 2)} AS avg_hours,
       {_even_sql('sla', 'tickets', 2)} * 100 AS sla_pct, {_even_sql('rsum', 'rated', 2)} AS avg_rating
FROM a ORDER BY department
"""

TICKETS_BY_TYPE_SQL = f"""
WITH c AS ({CLEAN_TICKETS_SQL})
SELECT type, count(*) AS tickets, {_even_sql('sum(rating)', 'count(rating)', 2)} AS avg_rating
FROM c WHERE type IS NOT NULL GROUP BY type ORDER BY type
"""

TICKETS_BY_WEEK_SQL = f"""
WITH c AS ({CLEAN_TICKETS_SQL}),
w AS (SELECT CAST(created AS DATE) + CAST(7 - isodow(created) AS INTEGER) AS week_end, count(*) AS n
      FROM c WHERE created IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end FROM w)
SELECT cal.week_end, strftime(cal.week_end, '%d.%m') AS week_label, CAST(coalesce(w.n, 0) AS BIGINT) AS tickets
FROM cal LEFT JOIN w USING (week_end) ORDER BY cal.week_end
"""

TICKET_SLA_REPORT_SQL = TICKET_SUMMARY_SQL

TICKET_CSV_ROUNDTRIP_SQL = """
SELECT ticket_id, nullif(created, '') AS created, nullif(closed, '') AS closed,
       nullif(department, '') AS department, nullif(type, '') AS type, nullif(status, '') AS status,
       nullif(operator, '') AS operator, nullif(rating, '') AS rating
FROM ticket_export
"""


def operator_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per operator: tickets, closed tickets, mean hours, SLA percent and mean rating."""
    return service.operator_workload(_cleaned(spark, root))


OPERATOR_WORKLOAD_SQL = f"""
WITH c AS ({CLEAN_TICKETS_SQL}),
a AS (SELECT operator, count(*) AS tickets, count(hours) AS closed, sum({_SEC}) AS secs,
             count(*) FILTER (WHERE hours IS NOT NULL AND in_sla) AS sla, sum(rating) AS rsum, count(rating) AS rated
      FROM c GROUP BY operator)
SELECT operator, tickets, closed, {_even_sql('secs', 'closed * 3600', 2)} AS avg_hours,
       {_even_sql('sla * 100', 'closed', 1)} AS sla_pct, {_even_sql('rsum', 'rated', 2)} AS avg_rating
FROM a ORDER BY tickets DESC, operator
"""


def weekly_sla_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per week of creation: closed tickets, their mean hours and SLA percent."""
    return service.weekly_sla_trend(_cleaned(spark, root))


WEEKLY_SLA_TREND_SQL = f"""
WITH c AS ({CLEAN_TICKETS_SQL}),
w AS (SELECT CAST(created AS DATE) + CAST(7 - isodow(created) AS INTEGER) AS week_end, count(*) AS closed,
             sum({_SEC}) AS secs, count(*) FILTER (WHERE in_sla) AS sla
      FROM c WHERE created IS NOT NULL AND hours IS NOT NULL GROUP BY 1)
SELECT week_end, strftime(week_end, '%d.%m') AS week_label, closed,
       {_even_sql('secs', 'closed * 3600', 2)} AS avg_hours, {_even_sql('sla * 100', 'closed', 1)} AS sla_pct
FROM w ORDER BY week_end
"""

TICKET_BACKLOG_SQL = f"""
WITH t AS (SELECT created, closed FROM ({CLEAN_TICKETS_SQL})
           WHERE created IS NOT NULL AND CASE WHEN closed IS NULL THEN status = 'В работе' ELSE closed >= created END),
d AS (SELECT CAST(unnest(generate_series(date_trunc('day', min(created)), date_trunc('day', greatest(max(created), max(closed))),
                                         INTERVAL 1 DAY)) AS DATE) AS day FROM t)
SELECT day, count(*) FILTER (WHERE CAST(created AS DATE) = day) AS opened,
       count(*) FILTER (WHERE CAST(closed AS DATE) = day) AS closed,
       count(*) FILTER (WHERE CAST(created AS DATE) <= day AND (closed IS NULL OR CAST(closed AS DATE) > day)) AS open_at_end
FROM d, t GROUP BY day ORDER BY day
"""
