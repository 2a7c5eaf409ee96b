"""Test approximate aggregates against exact results and ML models against held-out labels."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from streetledger.learning import apartment_buildings, search_match
from streetledger.queries import AS_OF, audits
from streetledger.queries.sql import statement
from streetledger.sources.dataset import Dataset
from tests import small_town
from tests.support import to_multiset, make_registry, run_sql, table

CUTOFF_DATE = date(2025, 3, 25)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    _, exact = run_sql(
        """SELECT coalesce(region::VARCHAR, 'all'), count(*), count(DISTINCT objectid),
            count(DISTINCT parentobjid) FILTER (parentobjid > 0), count(DISTINCT path)
        FROM adm_hierarchy GROUP BY ROLLUP (region)""",
        data_dir,
    )
    estimates = {
        row[0]: row for row in audits.approx_region_profile(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for region, n_rows, *distinct_counts in exact:
        assert estimates[region].n_rows == n_rows
        assert list(estimates[region][2:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_fanout_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    _, exact = run_sql(
        f"""WITH nodes AS (SELECT * FROM ({statement("active_nodes")}) WHERE levelid IS NOT NULL)
        SELECT above, below, list(n ORDER BY n) FROM (
            SELECT parent.objectid, parent.levelid AS above, child.levelid AS below, count(*) AS n
            FROM nodes parent JOIN nodes child ON child.parentobjid = parent.objectid GROUP BY ALL
        ) GROUP BY ALL""",
        data_dir,
    )
    estimates = {
        row[:2]: row for row in audits.fanout_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for parent_level, child_level, fanouts in exact:
        row, n = estimates[parent_level, child_level], len(fanouts)
        assert (row.n_parents, row.n_children, row.max_children) == (
            n,
            sum(fanouts),
            fanouts[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [
                rank
                for rank, fanout in enumerate(fanouts, start=1)
                if fanout == estimate
            ]
            assert any(abs(rank - quantile * n) <= 0.01 * n + 1 for rank in ranks)


def test_building_classifier_meets_auc_threshold_on_held_out_regions(
    spark, data_dir, tmp_path
):
    registry = Dataset(spark, data_dir).registry
    predictions = apartment_buildings.predict_apartment_buildings(
        registry, AS_OF, str(tmp_path)
    ).collect()
    _, labels = run_sql(
        f"""SELECT objectid, region, apartmentbuilding IS NOT NULL
        FROM ({statement("active_nodes")}) JOIN ({statement("pivot_params")}) USING (objectid)
        WHERE levelid = 10""",
        data_dir,
    )
    assert to_multiset(row[:3] for row in predictions) == to_multiset(labels)
    assert all(0 <= row.score <= 1 for row in predictions)
    positive_scores, negative_scores = (
        [row.score for row in predictions if row.is_marked == label]
        for label in (True, False)
    )
    auc = (
        sum(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )
        / len(positive_scores)
        / len(negative_scores)
    )
    assert auc >= 0.8
    assert spark.read.parquet(str(tmp_path / "quality")).first().auc == pytest.approx(
        auc, abs=0.005
    )


def test_building_scores_default_to_one_half_without_training_data(spark, tmp_path):
    registry = make_registry(spark, small_town.tables())
    scores_df = apartment_buildings.predict_apartment_buildings(
        registry, AS_OF, str(tmp_path)
    )
    assert to_multiset(scores_df) == to_multiset(
        [(5, 61, True, 0.5), (11, 61, False, 0.5), (13, 61, False, 0.5)]
    )


def test_search_matching_works_without_labelled_lookups(spark, tmp_path):
    expected_by_query = {
        "г. Приморск, ул. Содовая, д. 12, кв. 45": 6,
        "Приморск Сад": 4,
        "qwerty": None,
        " , ": None,
        None: None,
    }
    rows = [
        {"lookup_id": index, "query_text": text}
        for index, text in enumerate(expected_by_query)
    ]
    searches_df = table(spark, "lookups", rows).withColumn(
        "asked_at", F.lit(CUTOFF_DATE)
    )
    registry = make_registry(spark, small_town.tables())
    matches_df = search_match.train_and_predict_matches(
        registry, searches_df, CUTOFF_DATE, str(tmp_path)
    )
    assert to_multiset(matches_df.select("lookup_id", "objectid")) == to_multiset(
        enumerate(expected_by_query.values())
    )
