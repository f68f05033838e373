"""Shop item action jobs."""

from __future__ import annotations

from quarry.operators import shop as sh
from quarry.runtime import run_dir
from quarry.sources.files import read_csv
from quarry.sources.tables import read_table, write_and_read


def _actions(spark, root):
    return read_table(spark, root, "item_actions")


def item_preferences(spark, root):
    return sh.item_preferences(_actions(spark, root))


def item_cooccurrence(spark, root):
    return sh.item_cooccurrence(sh.item_preferences(_actions(spark, root)))


def item_cf_recommend(spark, root):
    prefs = sh.item_preferences(_actions(spark, root))
    return sh.item_cf_recommend(prefs, sh.item_cooccurrence(prefs))


def item_top_users(spark, root):
    return sh.item_top_users(_actions(spark, root))


def user_item_index(spark, root):
    return sh.user_item_index(_actions(spark, root))


def item_leaderboard(spark, root):
    return sh.item_leaderboard(_actions(spark, root))


def action_cogroup(spark, root):
    return sh.action_cogroup(_actions(spark, root))


def import_actions(spark, files: str, table: str | None = None):
    """Load a folder of CSV exports, each with its own header line, into one typed table.

    ``table`` is the new table's folder; without it, the job chooses one.
    """
    rows = read_csv(spark, files, "item_id string, user_id string, action string, vtime string")
    return write_and_read(sh.with_action_time(rows), table or f"{run_dir(spark, 'import_actions')}/actions")
