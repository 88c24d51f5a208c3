from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comeback.llm import frames, queries, text
from comeback.llm.components import connected_components
from comeback.llm.periodic_runs import find_runs
from comeback.sources import files
from tests.llm.support import reference_tokenize


@settings(deadline=None)
@given(st.lists(st.text("abAB1 _.\né—漢", max_size=12), min_size=1, max_size=6))
def test_word_hashes_match_iff_words_match(texts):
    hashed = text.words(text.as_block(["skipped", *texts])[1:])
    expected = [reference_tokenize(doc) for doc in texts]
    assert hashed.sizes.tolist() == [len(words) for words in expected]
    word_hashes = [
        text.words(text.as_block([word])).values[0]
        for words in expected
        for word in words
    ]
    assert hashed.values.tolist() == word_hashes
    assert len(set(word_hashes)) == len({word for words in expected for word in words})


def test_blocks_split_at_size_limit_and_preserve_all_texts(monkeypatch):
    monkeypatch.setattr(text, "BLOCK_BYTES", 5)
    texts = text.as_block(["ab", "cd", "e" * 9, "", "f"])
    blocks = [block.to_pylist() for block in text.blocks(texts)]
    assert blocks == [["ab", "cd"], ["e" * 9], ["", "f"]]


def test_overloaded_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(frames, "FILTER_WORDS", 4)
    flagged_df = frames.with_bloom_filter_flag(
        spark.range(1000), "hit", F.col("id"), spark.range(0, 1000, 10)
    )
    hits = {row.id for row in flagged_df.filter("hit").collect()}
    assert set(range(0, 1000, 10)) <= hits and len(hits) < 600


def test_bounded_sample_is_independent_of_partitioning_and_duplicates(spark):
    input_df = spark.range(1000)
    baseline_sample, repartitioned_sample = (
        sorted(frames.bounded_sample(df, F.xxhash64("id"), 10).collect())
        for df in (input_df, input_df.union(input_df).repartition(5))
    )
    assert baseline_sample == repartitioned_sample and len(baseline_sample) == 10


def test_connected_components_handles_chain_and_star_and_cleans_up_files(spark):
    chain = [(n * 37 % 101, (n + 1) * 37 % 101) for n in range(100)]
    edges = (
        chain + [(999, n) for n in range(200, 260)] + [(7, 7), (500, 500), (999, 200)]
    )
    with frames.scratch(spark) as store:
        components_df = connected_components(spark.createDataFrame(edges), store)
        roots = dict(components_df.collect())
        scratch_dir = components_df.inputFiles()[0].rsplit("/", 2)[0]
        assert len(files.children(spark, scratch_dir)) > 2
    assert roots == dict.fromkeys(range(1, 101), 0) | dict.fromkeys(
        [*range(201, 260), 999], 200
    )
    assert not files.exists(spark, scratch_dir)


def test_arrow_batch_size_is_set_only_by_entry_points_when_unset(spark, tiny_dir):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_conf = session.conf.getAll
    assert (
        find_runs(session.sql("SELECT 'a a a a a a' AS text")).first().collapsed == "a"
    )
    assert session.conf.getAll == original_conf

    queries.document_runs(session, tiny_dir)
    assert session.conf.get(conf_key) == str(8 << 20)
    session.conf.set(conf_key, 1000)
    queries.document_runs(session, tiny_dir)
    assert session.conf.get(conf_key) == "1000"
