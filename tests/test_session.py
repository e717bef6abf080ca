"""Work folders come from the session's checkpoint folder and are fresh for every run."""

from __future__ import annotations

from tillroll.session import checkpoint_root, new_work_folder, use_utc


def test_work_folders_sit_under_the_checkpoint_root_and_differ(spark):
    root = checkpoint_root(spark)
    a, b = new_work_folder(spark, "landing"), new_work_folder(spark, "landing")
    assert a.startswith(root) and b.startswith(root)
    assert a != b and "landing-" in a


def test_use_utc_sets_the_session_zone(spark):
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
