"""Audits, subscription views and play hygiene equal their SQL statements."""

import pytest

from encore.operators import audits, plays, subscriptions
from encore.plans import integrity, listening
from tests.conftest import assert_same

CASES = [
    ("audit_primary_keys", integrity.audit_primary_keys, audits.AUDIT_PRIMARY_KEYS_SQL),
    ("audit_foreign_keys", integrity.audit_foreign_keys, audits.AUDIT_FOREIGN_KEYS_SQL),
    ("audit_column_limits", integrity.audit_column_limits, audits.AUDIT_COLUMN_LIMITS_SQL),
    ("subscription_status", integrity.subscription_status, subscriptions.SUBSCRIPTION_STATUS_SQL),
    ("subscription_coverage_spans", integrity.subscription_coverage_spans, subscriptions.SUBSCRIPTION_COVERAGE_SPANS_SQL),
    ("dedupe_plays", listening.dedupe_plays, plays.DEDUPE_PLAYS_SQL),
    ("late_play_summary", listening.late_play_summary, plays.LATE_PLAY_SUMMARY_SQL),
    ("quarantine_invalid_plays", listening.quarantine_invalid_plays, plays.QUARANTINE_INVALID_PLAYS_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_reference_sql(spark, request, folder, name, build, sql):
    path = request.getfixturevalue(folder)
    assert_same(build(spark, path), path, sql)


def test_warehouse_built_from_sources_is_sound(spark, sf):
    assert integrity.audit_warehouse_keys(spark, sf).count() == 0


def test_dedupe_is_idempotent(spark, odd):
    from encore.sources.tables import SourceTables

    once = plays.dedupe_plays(SourceTables(spark, odd)["plays"])
    twice = plays.dedupe_plays(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
