"""Test the models against baselines on held-out orders and check for data leakage."""

import itertools
import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, desc, lit, when, xxhash64

from cratebook.learning.churn import churn_risk
from cratebook.learning.company_matching import match_companies
from cratebook.learning.company_pairs import (
    FEATURE_KIND_WEIGHTS,
    compare_company_pairs,
    extract_shared_features,
)
from cratebook.learning.crate_type import predict_crate_types
from cratebook.learning.forecast import forecast_sales
from cratebook.learning.order_value import estimate_order_values
from cratebook.learning.recommendations import recommend_owners
from cratebook.learning.segments import segment_companies
from cratebook.plans import inputs
from cratebook.plans import predictions as queries
from cratebook.plans.predictions import TRAINING_CUTOFF as CUTOFF
from cratebook.plans.sql_views import with_views
from cratebook.schemas import CRATE_TYPES
from tests.comparison import assert_matches_sql, assert_same_rows, connect_duckdb, rows
from tests.records import (
    make_contact_json,
    invoice,
    make_invoices_df,
    order,
    make_orders_df,
)
from tests.settings import CLUSTER_LIKE_CONF, configured

ORDER_VALUES_SQL = """(
    SELECT *, coalesce(day < '2025-01-01' AND actual_net IS NOT NULL, false) AS is_training
    FROM (SELECT order_id, min(order_date) AS day, min(company_id) AS company_id
          FROM typed_orders WHERE order_id IS NOT NULL GROUP BY order_id)
    LEFT JOIN (SELECT order_id, CAST(sum(net) AS DOUBLE) AS actual_net FROM typed_invoices
               GROUP BY order_id HAVING sum(net) > 0) USING (order_id))"""
COMPANY_OWNER_PAIRS_SQL = """(SELECT DISTINCT company_id, salesowner FROM listings
             WHERE company_id IS NOT NULL AND order_date < '2025-01-01')"""

# For each model: reference SQL for the non-predicted columns and a validator for the prediction.
GROUND_TRUTH_SQL = {
    queries.predict_crate_type: (
        """SELECT order_id, company_id, CASE WHEN known_type THEN crate_type END AS actual_type
           FROM typed_orders WHERE (known_type AND order_date < '2025-01-01') IS NOT TRUE""",
        lambda predicted: predicted in CRATE_TYPES,
    ),
    queries.estimate_order_value: (
        f"SELECT order_id, company_id, actual_net FROM {ORDER_VALUES_SQL} WHERE NOT is_training",
        lambda predicted: 0 < predicted < np.inf,
    ),
    queries.predict_company_churn: (
        """SELECT company_id,
                  CAST(DATE '2024-12-31' - max(order_date) FILTER (year(order_date) = 2024)
                       AS INTEGER) AS days_silent,
                  count(*) FILTER (order_date BETWEEN '2025-01-01' AND '2025-06-30') = 0 AS lapsed
           FROM typed_orders WHERE company_id IS NOT NULL
           GROUP BY company_id HAVING days_silent IS NOT NULL""",
        lambda score: 0 <= score <= 1,
    ),
    queries.forecast_plastic_sales: (
        """SELECT salesowner, month AS year_month,
                  count(*) FILTER (sold_in = month) AS actual_orders
           FROM (SELECT salesowner, year_month AS sold_in,
                        unnest(['2025-04', '2025-05', '2025-06']) AS month FROM plastic_sales)
           GROUP BY salesowner, month HAVING bool_or(sold_in BETWEEN '2024-04' AND '2025-03')""",
        lambda forecast: 0 <= forecast < np.inf,
    ),
    queries.segment_companies: (
        """SELECT company_id, avg(CAST(crate_type = 'Plastic' AS DOUBLE)) AS plastic_share,
                  avg(CAST(crate_type = 'Wood' AS DOUBLE)) AS wood_share,
                  avg(CAST(crate_type = 'Metal' AS DOUBLE)) AS metal_share
           FROM typed_orders WHERE known_type AND company_id IS NOT NULL GROUP BY company_id""",
        lambda segment: segment in range(5),
    ),
}


def query_metrics(result, data_dir, sql):
    """Register `result` as a view alongside the raw tables and return the single row of `sql`."""
    with connect_duckdb(data_dir) as connection:
        connection.register("result", result.toArrow())
        return connection.sql(with_views(sql)).fetchall()[0]


@pytest.mark.parametrize("query", GROUND_TRUTH_SQL)
def test_every_expected_row_has_valid_prediction(spark, skewed_dir, query):
    sql, is_valid = GROUND_TRUTH_SQL[query]
    with configured(spark, CLUSTER_LIKE_CONF):
        result = query(spark, skewed_dir)
        assert_matches_sql(
            result.select(result.columns[:-1]), skewed_dir, with_views(sql)
        )
        assert all(is_valid(row[-1]) for row in result.collect())


def test_crate_type_accuracy_matches_company_mode_baseline(spark, sample_dir):
    sql = """
        SELECT avg(CAST(actual_type = predicted_type AS INTEGER)),
               avg(CAST(actual_type = coalesce(favourite, 'Plastic') AS INTEGER))
        FROM result LEFT JOIN (
            SELECT company_id, first(crate_type ORDER BY n DESC, crate_type) AS favourite
            FROM (SELECT company_id, crate_type, count(*) AS n FROM typed_orders
                  WHERE known_type AND order_date < '2025-01-01' GROUP BY ALL)
            GROUP BY company_id) USING (company_id)"""
    accuracy, baseline = query_metrics(
        queries.predict_crate_type(spark, sample_dir), sample_dir, sql
    )
    assert accuracy > baseline - 0.015


def test_order_value_estimates_beat_company_geometric_mean_baseline(spark, sample_dir):
    sql = f"""
        SELECT avg(abs(ln(predicted_net / actual_net))), avg(abs(usual - ln(actual_net)))
        FROM result JOIN (SELECT company_id, avg(ln(actual_net)) AS usual FROM {ORDER_VALUES_SQL}
                          WHERE is_training GROUP BY company_id) USING (company_id)"""
    error, baseline = query_metrics(
        queries.estimate_order_value(spark, sample_dir), sample_dir, sql
    )
    assert error < 0.9 * baseline


def test_churn_auc_beats_recency_baseline(spark, sample_dir):
    result = queries.predict_company_churn(spark, sample_dir).toPandas()

    def compute_auc(scores):
        differences = (
            scores[result.lapsed].values[:, None] - scores[~result.lapsed].values
        )
        return (np.sign(differences).mean() + 1) / 2

    assert compute_auc(result.churn_score) > compute_auc(result.days_silent)


def test_forecasts_beat_monthly_mean_baseline(spark, large_sample_dir):
    sql = """
        SELECT sum(abs(forecast_orders - actual_orders)), sum(abs(mean - actual_orders))
        FROM result JOIN (SELECT salesowner, count(*) / 12 AS mean FROM plastic_sales
                          WHERE year_month BETWEEN '2024-04' AND '2025-03' GROUP BY salesowner)
        USING (salesowner)"""
    forecast = queries.forecast_plastic_sales(spark, large_sample_dir)
    error, baseline = query_metrics(forecast, large_sample_dir, sql)
    assert error < 0.95 * baseline


def test_models_are_robust_to_duplicate_spike_in_training_data(spark, sample_dir):
    orders = inputs.orders(spark, sample_dir)
    top_group = (
        orders.groupBy("company_id", "salesowners")
        .count()
        .orderBy(desc("count"))
        .first()
    )
    duplicate = order(
        order_date="15.11.24", company_id="copier", salesowners=top_group.salesowners
    )
    with_duplicates = orders.unionByName(make_orders_df(spark, *[duplicate] * 4000))
    for model, error in [
        (forecast_sales, F.abs(col("forecast_orders") - col("actual_orders"))),
        (
            predict_crate_types,
            (col("predicted_type") != col("actual_type")).cast("int"),
        ),
    ]:
        base_error, spike_error = (
            model(df, CUTOFF).agg(avg(error)).first()[0]
            for df in (orders, with_duplicates)
        )
        assert spike_error < 1.1 * base_error


def test_forecast_tracks_new_owner_sales_volume(spark, sample_dir):
    sales = [
        order(order_date=day, salesowners="New") for day in ("15.11.24", "15.12.24")
    ] * 100
    orders = inputs.orders(spark, sample_dir).unionByName(make_orders_df(spark, *sales))
    forecasts = rows(
        forecast_sales(orders, CUTOFF).where("salesowner = 'New'"), "forecast_orders"
    )
    assert len(forecasts) == 3 and all(60 < forecast < 140 for (forecast,) in forecasts)


def test_forecast_and_churn_models_train_on_long_term_history(spark):
    def make_monthly_orders(name, years, count_for_month):
        days = [
            (month, f"01.{month:02}.{year:02}")
            for year in years
            for month in range(1, 13)
        ]
        fields = {"salesowners": name, "company_id": name}
        return [
            order(order_date=day, **fields)
            for month, day in days
            for _ in range(count_for_month(month))
        ]

    steady = make_monthly_orders("Steady", [24], lambda month: 20)
    seasonal = make_monthly_orders(
        "Retired", range(2, 12), lambda month: 36 if month <= 4 else 12
    )
    histories = make_orders_df(spark, *steady), make_orders_df(
        spark, *steady, *seasonal
    )
    for model, min_change in [(forecast_sales, 4), (churn_risk, 0.01)]:
        before, after = (
            max(row[-1] for row in rows(model(df, CUTOFF))) for df in histories
        )
        assert abs(after - before) > min_change


def test_segments_converge_with_lower_inertia_than_dominant_type_baseline(
    spark, sample_dir
):
    result = queries.segment_companies(spark, sample_dir).toPandas()
    points = result[["metal_share", "plastic_share", "wood_share"]]

    def compute_inertia(labels):
        return ((points - points.groupby(labels).transform("mean")) ** 2).sum().sum()

    centers = points.groupby(result.segment).mean()
    nearest = np.linalg.norm(points.values[:, None] - centers.values, axis=2).argmin(
        axis=1
    )
    assert (
        list(centers.index) == [0, 1, 2, 3, 4]
        and centers.plastic_share.is_monotonic_decreasing
    )
    assert (nearest == result.segment).all()
    assert compute_inertia(result.segment) < 0.7 * compute_inertia(
        points.idxmax(axis=1)
    )


def test_recommendation_hit_rate_exceeds_twice_popularity_baseline(spark, sample_dir):
    sql = f"""
        WITH joined AS (
            SELECT company_id, salesowner FROM listings WHERE order_date >= '2025-01-01'),
        popular AS (
            SELECT company_id, salesowner
            FROM (SELECT * FROM (SELECT DISTINCT company_id FROM {COMPANY_OWNER_PAIRS_SQL}),
                                (SELECT salesowner, count(*) AS n FROM {COMPANY_OWNER_PAIRS_SQL} GROUP BY ALL))
            ANTI JOIN {COMPANY_OWNER_PAIRS_SQL} USING (company_id, salesowner)
            QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY n DESC, salesowner) <= 3)
        SELECT (SELECT count(DISTINCT company_id) FROM result NATURAL JOIN joined),
               (SELECT count(DISTINCT company_id) FROM popular NATURAL JOIN joined)"""
    hits, baseline = query_metrics(
        queries.recommend_owners(spark, sample_dir), sample_dir, sql
    )
    assert hits > 2 * baseline > 0


def test_recommends_up_to_three_new_owners_per_company(spark):
    teams = {
        "all": "A, B, C, D, E",
        "most": "A, B, C, D",
        "pair": "A, B",
        "lone": "E",
        None: "F",
    }
    orders = make_orders_df(
        spark,
        *[order(company_id=company, salesowners=teams[company]) for company in teams],
    )
    expected = {"most": "E", "pair": "CDE", "lone": "ABC"}
    assert_same_rows(
        recommend_owners(orders, CUTOFF),
        [
            (company, rank, name)
            for company in expected
            for rank, name in enumerate(expected[company], start=1)
        ],
    )


def test_models_do_not_leak_post_cutoff_data(spark, sample_dir):
    orders, invoices = inputs.read_orders_and_invoices(spark, sample_dir)
    is_holdout = (col("order_date") >= CUTOFF).eqNullSafe(True)
    train_orders = orders.where(~is_holdout)
    relabeled_type = when(is_holdout, "Wood").otherwise(col("crate_type"))
    relabeled_orders = orders.withColumn("crate_type", relabeled_type)
    train_invoices = invoices.join(train_orders, "order_id", "semi")
    for label_col, model, original, modified in [
        ("actual_type", predict_crate_types, [orders], [relabeled_orders]),
        (
            "actual_net",
            estimate_order_values,
            [orders, invoices],
            [orders, train_invoices],
        ),
        ("lapsed", churn_risk, [orders], [train_orders]),
        ("actual_orders", forecast_sales, [orders], [train_orders]),
        ("", recommend_owners, [orders], [train_orders]),
    ]:
        assert_same_rows(
            model(*modified, CUTOFF).drop(label_col),
            model(*original, CUTOFF).drop(label_col),
        )


def test_models_handle_single_training_order(spark):
    orders = make_orders_df(
        spark, order(crate_type="Wood"), order("o2", order_date="01.02.25")
    )
    assert rows(predict_crate_types(orders, CUTOFF), "predicted_type") == [("Wood",)]
    values = estimate_order_values(orders, make_invoices_df(spark, invoice()), CUTOFF)
    assert rows(values, "predicted_net") == [(100.0,)]
    assert rows(churn_risk(orders, CUTOFF), "days_silent", "lapsed") == [(365, False)]
    assert (
        rows(forecast_sales(orders, date(2025, 4, 1)), "forecast_orders")
        == [(0.0,)] * 3
    )
    assert rows(segment_companies(orders)) == [("c1", 0.5, 0.5, 0.0, 0)]
    assert rows(match_companies(orders)) == [("c1", "c1", 1, None)]


def test_matching_links_renamed_companies_without_false_merges(spark):
    rng = random.Random(0)
    records = [order(company_id=None), order(company_id="", company_name=None)]
    for company in range(240):
        contacts = [
            ("Kim", f"No{company}-{i}", f"Town{company % 12}") for i in range(2)
        ]
        team = [f"Owner{company % 15}-{i}" for i in range(4)]
        # A quarter of the companies get a second id under the same name, a twelfth under a new one.
        suffixes = (
            ["Farms", "Farms"]
            if company < 60
            else ["Farms", "Mills"][: 1 + (company < 80)]
        )
        for index, suffix in enumerate(suffixes):
            records += [
                order(
                    company_id=f"{company}-{index}",
                    company_name=f"Firm{company} {suffix} Ltd",
                    contact_data=make_contact_json(
                        rng.choice([*contacts * 5, ("Front", "Desk")])
                    ),
                    salesowners=", ".join(rng.sample(team, 2)),
                )
                for _ in range(rng.randint(3, 8))
            ]
    records += [
        order(company_id=f"{i}-0", company_name="Cash sale") for i in range(100, 140)
    ]
    records += [record | {"company_id": "walk-in"} for record in records[::5]]
    result = {
        row.company_id: row
        for row in match_companies(make_orders_df(spark, *records)).collect()
    }

    assert len(result) == 322
    assert all(
        company_id.split("-")[0] == row.resolved_id.split("-")[0]
        for company_id, row in result.items()
    )
    assert all(result[f"{company}-1"].id_count == 2 for company in range(60))
    assert (
        sum(
            result[f"{company}-1"].learned_score is not None
            for company in range(60, 80)
        )
        >= 18
    )


def test_matching_merges_many_ids_per_company_but_not_placeholder_names(
    spark, sample_dir
):
    rng = random.Random(0)

    def make_company_orders(name, id_count, get_surname):
        return [
            order(
                company_id=f"{name}-{index}",
                company_name=name,
                contact_data=make_contact_json(("Kim", get_surname(index), "Lugo")),
                salesowners=rng.choice(["Ada", "Ada, Bo", "Cy"]),
            )
            for index in range(id_count)
        ]

    records = make_company_orders(
        "Eleven Farms", 11, lambda _: "Elf"
    ) + make_company_orders("Many Mills", 200, lambda _: "Mill")
    records += make_company_orders("Cash sale", 40, lambda index: f"Buyer{index}")
    synthetic = make_orders_df(spark, *records)
    for orders in (synthetic, synthetic.unionByName(inputs.orders(spark, sample_dir))):
        id_counts = dict(rows(match_companies(orders), "company_id", "id_count"))
        actual = {
            (record["company_name"], id_counts[record["company_id"]])
            for record in records
        }
        assert actual == {("Eleven Farms", 11), ("Many Mills", 200), ("Cash sale", 1)}


def test_candidate_pairs_include_all_pairs_above_similarity_threshold(spark):
    rng = random.Random(0)
    records = []
    features = {f"c{i:02}": Counter() for i in range(70)}
    for company, counts in features.items():
        for _ in range(rng.randint(1, 3)):
            words = [f"firm{rng.randrange(30)}", rng.choice(["ltd", "co"])]
            surname, city, owner = (f"n{rng.randrange(size)}" for size in (50, 4, 9))
            counts.update(
                [("name", "".join(words)), *[("word", word) for word in words]]
            )
            counts.update([("contact", surname), ("city", city), ("owner", owner)])
            fields = {
                "contact_data": make_contact_json(("Kim", surname, city)),
                "salesowners": owner,
            }
            records.append(
                order(company_id=company, company_name=" ".join(words), **fields)
            )
    company_counts = Counter(
        feature for counts in features.values() for feature in counts
    )

    def compute_weight(company, feature):
        counts = features[company]
        share = counts[feature] / sum(
            count for (kind, _), count in counts.items() if kind == feature[0]
        )
        return (
            FEATURE_KIND_WEIGHTS[feature[0]]
            * share
            / math.log2(company_counts[feature])
        )

    similarities = {
        (a, b): sum(
            min(compute_weight(a, feature), compute_weight(b, feature))
            for feature in features[a] & features[b]
        )
        for a, b in itertools.combinations(features, 2)
    }
    pairs = compare_company_pairs(
        extract_shared_features(make_orders_df(spark, *records)), 0.2501
    )
    candidates = {
        tuple(sorted(ids)): score
        for *ids, score in rows(pairs, "src", "dst", "similarity")
    }
    similar_pairs = {pair for pair, score in similarities.items() if score >= 0.2501}
    assert len(similar_pairs) > 100 and similar_pairs <= candidates.keys()
    assert len(candidates) < len(similarities) / 2
    assert candidates == pytest.approx(
        {pair: similarities[pair] for pair in candidates}
    )


def make_orders_with_owners(spark, teams):
    owner_lists = {
        company: ", ".join(f"Owner{i}" for i in team) for company, team in teams.items()
    }
    null_fields = {"company_name": None, "contact_data": None}
    records = [
        order(company_id=company, salesowners=owner_lists[company], **null_fields)
        for company in owner_lists
    ]
    return make_orders_df(spark, *records)


def count_shuffled_rows(plan):
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_pair_comparison_avoids_shuffling_one_row_per_feature(spark):
    orders = make_orders_with_owners(spark, {f"c{i}": range(60) for i in range(40)})
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, settings):
        pairs = compare_company_pairs(extract_shared_features(orders), 0.25)
        assert [row.overlap_owner for row in pairs.collect()] == pytest.approx(
            [1.0] * 39
        )
    assert (
        39 <= count_shuffled_rows(pairs._jdf.queryExecution().executedPlan()) < 10 * 39
    )


def test_pair_comparison_uses_all_features_of_large_feature_sets(spark):
    teams = {
        "d": range(0, 800, 40),
        "c": range(500, 800),
        "b": range(700),
        "a": range(1, 900),
    }
    company_counts = Counter(owner for team in teams.values() for owner in team)
    with configured(spark, CLUSTER_LIKE_CONF):
        pairs = compare_company_pairs(
            extract_shared_features(make_orders_with_owners(spark, teams)), 0.0
        ).collect()
    assert sorted((row.src, row.dst) for row in pairs) == sorted(
        itertools.combinations(teams, 2)
    )
    for pair in pairs:
        shared_freqs = [
            company_counts[owner]
            for owner in teams[pair.src]
            if owner in teams[pair.dst]
        ]
        share = 1 / len(teams[pair.dst])
        similarity = sum(
            FEATURE_KIND_WEIGHTS["owner"] * share / math.log2(freq)
            for freq in shared_freqs
        )
        actual = (pair.similarity, pair.overlap_owner, pair.fewest_owner)
        assert actual == pytest.approx(
            (similarity, len(shared_freqs) * share, min(shared_freqs))
        )


def test_matching_links_sample_companies_after_id_and_name_change(spark, sample_dir):
    orders = inputs.orders(spark, sample_dir)
    should_rename = (xxhash64("company_id") % 12 == 0) & (xxhash64("order_id") % 2 == 0)
    renamed = {
        column: when(should_rename, concat(column, lit(" successor"))).otherwise(
            col(column)
        )
        for column in ("company_id", "company_name")
    }
    resolved_ids = dict(
        rows(match_companies(orders.withColumns(renamed)), "company_id", "resolved_id")
    )
    split_ids = [
        company for company in resolved_ids if f"{company} successor" in resolved_ids
    ]
    matched_ids = [
        company
        for company in split_ids
        if resolved_ids[company] == resolved_ids[f"{company} successor"]
    ]
    assert len(split_ids) >= 20 and len(matched_ids) >= 0.75 * len(split_ids)
    assert len({resolved_ids[company] for company in split_ids}) >= 0.9 * len(split_ids)
