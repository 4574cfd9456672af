from almoner.operators.key_filter import KeyFilter
from tests.support import collect_sorted_tuples


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    even_filter = KeyFilter.of(spark.range(0, 90_000, 2))
    passed_df, rejected_df = even_filter.split(spark.range(90_000), "id")
    assert rejected_df.filter("id % 2 = 0").isEmpty()
    assert 45_000 <= passed_df.count() == 90_000 - rejected_df.count() < 46_500


def test_undersized_filter_has_no_false_negatives(spark):
    keys_df = spark.range(200_000)
    assert KeyFilter.of(keys_df, n_keys=1).passing(keys_df, "id").count() == 200_000


def test_null_is_a_valid_key_and_empty_filter_rejects_all_rows(frame):
    df = frame("key STRING", [(None,), ("a",), ("b",)])
    key_filter = KeyFilter.of(df.filter("key IS DISTINCT FROM 'b'"))
    assert collect_sorted_tuples(key_filter.passing(df, "key")) == [(None,), ("a",)]
    assert KeyFilter.of(df.limit(0)).passing(df, "key").isEmpty()
