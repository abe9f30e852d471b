"""The whole batch flow: landed history replies to star tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airlake.plans.extract import advance_cursors, stage_history
from airlake.plans.lake_load import load_into_lake
from airlake.plans.star_load import load_star


def load_replies(spark: SparkSession, responses: DataFrame, state_root: str) -> None:
    """Stage the readings of ``responses``, merge them into the lake and load
    the touched days into the star tables, all under ``state_root``.

    Cursors move last, so a stopped run is simply run again. Loading the same
    replies again, or in parts, ends in the same tables.
    """
    staged = stage_history(spark, responses, state_root)
    done = load_into_lake(spark, staged.drop("request_id"), f"{state_root}/lake", state_root)
    if done.days:
        # Only these days changed, wherever the star's own cursor lies.
        load_star(spark, f"{state_root}/lake", f"{state_root}/warehouse", days=[date(*d) for d in done.days])
    advance_cursors(responses, staged, state_root)
