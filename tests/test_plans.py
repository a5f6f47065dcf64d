"""Tests for physical plan properties that determine job performance on large tables."""

import re

import pytest

from tests.building import dictionary, mentions
from tickertide.cli import QUERIES
from tickertide.operators import prefixes
from tickertide.operators.joins import broadcast_if_small, anti_join
from tickertide.plans import cleaning, market, metrics
from tickertide.session import BROADCAST_BYTES_KEY, configured
from tickertide.sources.inputs import Inputs
from tickertide.sources.scratch import stage


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def inputs(spark, data_dir):
    return Inputs(spark, data_dir)


def test_all_metrics_share_one_shuffle_and_one_sort(inputs, plan_of):
    plan = plan_of(metrics.rolling_metrics(inputs.mentions, 0, 2**31))
    assert plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 1
    assert "GreaterThanOrEqual(timestamp,0)" in plan
    assert not re.search("Python|Arrow|SinglePartition", plan)


def test_cleaning_does_not_shuffle_mentions(inputs, plan_of):
    plan = plan_of(cleaning.clean_mentions(inputs.mentions, inputs.dictionary))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_mapping_above_broadcast_threshold_uses_sort_merge_join(
    spark, inputs, plan_of, monkeypatch
):
    monkeypatch.setattr(prefixes, "stage", lambda df: df)
    with configured(spark, {BROADCAST_BYTES_KEY: 100}):
        assert "SortMergeJoin" in plan_of(
            cleaning.clean_mentions(inputs.mentions, inputs.dictionary)
        )


def test_anti_join_broadcasts_keys_only_after_size_check(inputs, plan_of):
    assert "Broadcast" not in plan_of(anti_join(inputs.mentions, inputs.copied_ids))
    assert "BroadcastHashJoin" in plan_of(
        anti_join(inputs.mentions, broadcast_if_small(inputs.copied_ids))
    )


def test_valid_pages_are_parsed_once_and_deduplicated_before_shuffle(inputs, plan_of):
    plan = plan_of(market.listings_per_load(inputs.listing_pages))
    assert plan.count(",ArrayType(StructType(StructField(data") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_report_scan_prunes_unused_columns(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["smoothed_attention"](spark, data_dir))
    assert "ReadSchema: struct<timestamp:bigint,symbol:string,count:double>" in plan
