"""Ticket cleaning and reports against DuckDB, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from bizlens.operators import cleaning, service
from bizlens.plans import tickets
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    (tickets.ticket_dedupe, tickets.TICKET_DEDUPE_SQL, False),
    (tickets.ticket_dedupe_audit, tickets.TICKET_DEDUPE_AUDIT_SQL, False),
    (tickets.clean_tickets, tickets.CLEAN_TICKETS_SQL, False),
    (tickets.ticket_summary, tickets.TICKET_SUMMARY_SQL, True),
    (tickets.tickets_by_department, tickets.TICKETS_BY_DEPARTMENT_SQL, True),
    (tickets.tickets_by_type, tickets.TICKETS_BY_TYPE_SQL, True),
    (tickets.tickets_by_week, tickets.TICKETS_BY_WEEK_SQL, True),
    (tickets.ticket_sla_report, tickets.TICKET_SLA_REPORT_SQL, False),
    (tickets.ticket_csv_roundtrip, tickets.TICKET_CSV_ROUNDTRIP_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql, ordered):
    assert_same_rows(rows_of(job(spark, root)), duck_rows(duck, sql), ordered=ordered)


RAW = "ticket_id bigint, created string, closed string, department string, type string, status string, operator string, rating string"


@pytest.fixture()
def raw(spark):
    # Made-up export rows for the test, deliberately corrupted: padded and mixed-case
    # labels, impossible dates, junk timestamps and free-text ratings.
    rows = [
        (1, "2024-01-05 09:15", "2024-01-06 09:15", " поддержка\t", "Вопрос", "в Работе ", None, "5"),
        (1, "2024-01-05 09:15", "2024-01-06 09:15", " поддержка\t", "Вопрос", "в Работе ", None, "5"),
        (1, "2024-01-05 09:15", "2024-01-06 09:15", " Поддержка\t", "Вопрос", "в Работе ", None, "5"),
        (2, "5.3.2024 9:05", "06.03.2024 09:06", "ДОСТАВКА", "Жалоба", "РЕШЕНО", "  ", "5 из 5"),
        (3, "31.02.2024 10:00", "-", "Оплата", "Жалоба", "Решено", "", "10"),
        (4, "вчера", "", "оплата", "Возврат", "Отклонено", "Иванов И. ", " 4"),
        (5, "2024-03-10 23:59", "2024-03-10 20:00", "Оплата", "Возврат", None, "Петрова А.", "0"),
        (6, "2024-03-11 00:00", " ", "Оплата", "Возврат", "", "Петрова А.", "4.0"),
    ]
    return spark.createDataFrame(rows, RAW)


def test_clean_edge_cases(raw):
    out = {r.ticket_id: r for r in cleaning.clean_tickets(raw).collect() if r.ticket_id != 1}
    rows_1 = [r for r in cleaning.clean_tickets(raw).collect() if r.ticket_id == 1]
    assert len(rows_1) == 2  # case-only differences survive deduplication
    r1 = rows_1[0]
    assert (r1.department, r1.status, r1.operator, r1.rating) == ("Поддержка", "В работе", "Не назначен", 5)
    assert r1.hours == 24.0 and r1.in_sla is True
    r2 = out[2]
    assert r2.created == dt.datetime(2024, 3, 5, 9, 5) and r2.closed == dt.datetime(2024, 3, 6, 9, 6)
    assert r2.hours == pytest.approx(24 + 1 / 60) and r2.in_sla is False and r2.rating is None
    assert r2.operator == "Не назначен" and r2.status == "Решено"
    assert out[3].created is None and out[3].closed is None and out[3].hours is None
    assert out[3].in_sla is False and out[3].rating is None
    assert out[4].created is None and out[4].rating is None and out[4].operator == "Иванов И."
    assert out[5].hours == pytest.approx(-(3 + 59 / 60)) and out[5].in_sla is True
    assert out[5].rating == 0 and out[5].status is None
    assert out[6].status == "" and out[6].rating is None


def test_audit(raw):
    (a,) = cleaning.dedupe_audit(raw).collect()
    assert (a.loaded, a.removed) == (8, 1)


def test_weeks_fill_and_sunday_boundary(raw):
    weeks = [(r.week_end, r.week_label, r.tickets) for r in service.tickets_by_week(cleaning.clean(cleaning.dedupe_rows(raw))).collect()]
    assert weeks[0] == (dt.date(2024, 1, 7), "07.01", 2)
    assert (dt.date(2024, 3, 10), "10.03", 2) in weeks  # Tuesday 5 March and Sunday 10 March 23:59
    assert weeks[-1] == (dt.date(2024, 3, 17), "17.03", 1)  # Monday 11 March 00:00
    assert (dt.date(2024, 1, 14), "14.01", 0) in weeks
    assert sum(w[2] for w in weeks) == 5


def test_summary_even_median_and_empty_closed(spark, raw):
    cleaned = cleaning.clean(cleaning.dedupe_rows(raw))
    summary = dict((r.metric, r.value) for r in service.ticket_summary(cleaned).collect())
    assert summary["total"] == 7 and summary["in_progress"] == 2 and summary["resolved"] == 2
    assert summary["rejected"] == 1 and summary["unrated"] == 4
    # closed hours: 24, 24, 24.0167, -3.9833 -> median (24 + 24) / 2
    assert summary["median_hours"] == 24.0
    assert summary["sla_pct"] == 75.0
    none_closed = cleaned.where("hours IS NULL")
    s2 = dict((r.metric, r.value) for r in service.ticket_summary(none_closed).collect())
    assert s2["mean_hours"] is None and s2["median_hours"] is None and s2["sla_pct"] is None


def test_approx_median_within_rank_tolerance(spark, root):
    cleaned = tickets._cleaned(spark, root).where("hours IS NOT NULL").cache()
    approx = {r.department: (r.tickets, r.median_hours) for r in tickets.approx_median_resolution(spark, root).collect()}
    for dept, (n, med) in approx.items():
        group = cleaned if dept is None else cleaned.where(cleaned.department == dept)
        hours = sorted(r.hours for r in group.select("hours").collect())
        assert len(hours) == n
        target = (n + 1) / 2
        ranks = [i + 1 for i, h in enumerate(hours) if h == med]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 0.5
    cleaned.unpersist()


def test_sla_report_publishes_tables(spark, root, tmp_path):
    out = str(tmp_path / "report")
    first = rows_of(tickets.ticket_sla_report(spark, root, out))
    second = rows_of(tickets.ticket_sla_report(spark, root, out))
    assert first == second
    for name in ("audit", "summary", "by_department", "by_type", "by_week"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0


def test_row_digest_distinguishes_null_empty_and_padding(spark):
    # made-up rows for the test
    rows = [(1, None, "a"), (1, "", "a"), (1, " ", "a"), (1, None, "a"), (1, "a", None)]
    df = spark.createDataFrame(rows, "id bigint, x string, y string")
    digests = [r[0] for r in df.select(cleaning.row_digest(df)).collect()]
    assert len(set(digests)) == 4 and digests[0] == digests[3]
