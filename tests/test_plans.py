"""Physical plan properties: pruned scans, pushed filters, pre-shuffle limits, no
Python evaluation in the relational jobs."""


from tastelake.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_prunes_and_pushes(spark, sf001):
    plan = _plan(jobs.top_positive_names(spark, sf001))
    assert "ReadSchema: struct<business_id:string,stars:double>" in plan
    assert "GreaterThan(stars,3.0)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan
    assert "EvalPython" not in plan


def test_group_top_k_limits_before_shuffle(spark, sf001):
    plan = _plan(jobs.top_useful_reviews(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_relational_jobs_stay_in_the_jvm(spark, sf001):
    for name in ["business_sentiment", "popular_by_category", "open_after", "user_activity_sessions",
                 "category_rating_by_month", "checkin_activity_by_day"]:
        assert "EvalPython" not in _plan(getattr(jobs, name)(spark, sf001)), name


def test_scale_conf_sizes_partitions():
    from tastelake.plans.config import scale_conf
    small = scale_conf(10 << 20, 8)
    assert small["spark.sql.shuffle.partitions"] == "8"
    big = scale_conf(100 * (1 << 40), 8000)
    n = int(big["spark.sql.shuffle.partitions"])
    assert n % 8000 == 0 and n * 256 * (1 << 20) >= 100 * (1 << 40)
