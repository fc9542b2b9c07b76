from collections import Counter

from tastemill.llm.repeats import number_duplicates
from tests.llm.corpus import documents
from tests.support import get_query_plan


def test_duplicates_are_numbered_consecutively_across_partitions(spark, either_join):
    texts = [[None, "twin", str(n)][n % 3] for n in range(900)]
    ids = [n % 6 or None for n in range(900)]
    rows = number_duplicates(
        documents(spark, texts, ids).repartition(7), "doc_id", "text"
    ).collect()
    key_counts = Counter(zip(ids, texts))
    expected = Counter(
        (*key, index) for key, count in key_counts.items() for index in range(count)
    )
    assert Counter((row.doc_id, row.text, row.repeat) for row in rows) == expected


def test_skips_join_when_ids_are_unique(spark):
    numbered_df = number_duplicates(documents(spark, ["twin"] * 3), "doc_id", "text")
    assert [row.repeat for row in numbered_df.collect()] == [0, 0, 0]
    assert "Join" not in get_query_plan(numbered_df)
    assert number_duplicates(documents(spark, []), "doc_id").collect() == []
