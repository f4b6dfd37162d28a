"""Jobs find their tables on any storage that Spark reads, named by a path with a scheme."""

import pytest

from tablesync.plans import mail_hub, star_tables
from tablesync.testing import rows_of


@pytest.mark.parametrize("job", [mail_hub.check_foreign_keys, mail_hub.reconcile_mail_counts, mail_hub.sync_table_auto,
                                 mail_hub.replica_lag_by_target, star_tables.sync_shared_tables])
def test_same_rows_for_a_path_with_a_scheme(spark, data_root, job):
    plain = rows_of(job(spark, f"{data_root}/sf0.001"))
    assert plain and rows_of(job(spark, f"file://{data_root}/sf0.001")) == plain


def test_counts_do_not_leak_between_names_with_dots(spark):
    from tablesync.operators.reconcile import table_counts
    counts = table_counts({"[dbo].[a.b]": spark.range(2), "[dbo.a].[b]": spark.range(3)}).collect()
    assert len({r.name_key for r in counts}) == 2
