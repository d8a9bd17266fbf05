"""Tests that near-duplicate removal never broadcasts tables that grow with the corpus."""

from tillsight.llm import simhash
from tillsight.sources.storage import materialize


def test_component_roots_and_retained_keys_are_not_broadcast(
    spark, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(simhash, "materialize", explain_and_materialize)
    docs = spark.range(40).selectExpr("id AS doc_id", "md5(string(id % 10)) AS text")
    deduplicated_df = explain_and_materialize(simhash.drop_near_duplicates(docs))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(10))
    assert "Broadcast" not in capsys.readouterr().out
