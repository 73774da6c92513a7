"""The corpus pipeline on small made-up documents, with odd rows and columns named as those that the stages use."""

import numpy as np
import pytest

import corpus_pipeline

# The columns of the documents table, then extra ones.
DOCUMENT = ("doc_id long, text string, lang string, source string, n_chars long, "
            "score double, document string, row long, component_id long, found string, statistics string, length long")
WORDS = {"aa": ["bola", "kasa", "mira", "tolo", "pira", "nolu"], "bb": ["schnitz", "werk", "stumpf", "krach", "zwo"]}


def documents(spark, rows):
    made = [(doc_id, text, lang, None, len(text or ""), 0.5, "x", 1, 2, "y", None, 3) for doc_id, text, lang in rows]
    return spark.createDataFrame(made, DOCUMENT)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents and labels: 0 to 199 are prose, 200 to 299 junk, the rest odd."""
    rng = np.random.default_rng(4)
    languages = [["aa", "bb"][i % 2] for i in range(300)]
    texts = [" ".join(rng.choice(WORDS[lang], 60)) + "." for lang in languages[:200]]
    texts += [" ".join(f"{x.upper()}!!" for x in rng.choice(WORDS[lang], 60)) for lang in languages[200:]]
    # The credential is made up.
    secret = texts[0][:-1] + " pwd=vR8#kq!Lz2 " + texts[2]
    odd = [(300, None, "aa"), (301, "", None), (302, "123 456", "bb"), (303, texts[4], None), (303, texts[4], None),
           (306, " ".join([texts[0]] * 4 + [texts[1]] * 4), "aa"), (304, secret, "aa"), (None, texts[6] + " " + texts[8], "aa"), (305, texts[10] * 300, "aa")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, [*zip(range(300), texts, languages), *odd]).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 200)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_keeps_the_clean_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, corpus), "stage")
        assert docs.dtypes == spark.read.parquet(f"{corpus}/documents.parquet").dtypes
        kept[name] = [x["doc_id"] for x in docs.select("doc_id").collect()]
    prose = set(range(200))
    # Texts without a letter have no language, and document 306 is written in two.
    assert sorted(x or -1 for x in kept["language"] if x != 0) == [-1, *range(1, 300), 303, 303, 304, 305]
    # Document 305 says the same 300 times, unlike all prose that the labels show.
    assert 305 not in kept["quality"]
    assert prose <= set(kept["quality"]) and not set(range(200, 300)) & set(kept["quality"])
    # One stays of document 4 and its two copies.
    assert prose - set(kept["near duplicates"]) <= {4}
    assert sum(x in (4, 303) for x in kept["near duplicates"]) == 1
    text = docs.filter("doc_id = 304").first()
    assert " pwd=[guess] " in text["text"] and text["n_chars"] == len(text["text"])


def test_all_stages_together(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus).toPandas()
    # All prose, the document with a credential, and the one without an id.
    assert packed["doc_id"].nunique() == 200 + 1 and packed["doc_id"].isna().sum() == 1
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 2048


def test_documents_without_rows_or_labels(spark, corpus, tmp_path):
    folder = str(tmp_path)
    empty = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    empty.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
    docs = documents(spark, [(1, "bola kasa", None), (2, None, None), (3, "12 !?", None)])
    assert corpus_pipeline.keep_good_quality(spark, docs, folder).count() == 3
    assert [x["doc_id"] for x in corpus_pipeline.keep_known_languages(spark, docs, folder).collect()] == [1]
