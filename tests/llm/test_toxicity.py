import random

import pytest
from pyspark.sql.functions import lit

from geopanel.llm import toxicity
from geopanel.llm.toxicity import TrainingConfig
from tests.llm.corpus import make_documents, generate_text, add_conflicting_columns
from tests.support import create_df, to_sorted_tuples

# These insults are made up for the test.
TOXIC_WORDS = ("Grumblex", "snorfwit", "вжухло")
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_text(doc_id):
    words = generate_text(doc_id, 40).split()
    if doc_id % 8 == 0:
        rng = random.Random(doc_id)
        words.insert(
            rng.randrange(40), rng.choice(TOXIC_WORDS) + rng.choice(["", "s", "!"])
        )
    return " ".join(words)


def make_corpus(spark, ids):
    return make_documents(spark, [(doc_id, make_text(doc_id)) for doc_id in ids])


def compute_accuracy(spark, model):
    scored = toxicity.with_toxicity(make_corpus(spark, range(5000, 5800)), model)
    return scored.selectExpr("avg(int(predicted = int(doc_id % 8 = 0)))").first()[0]


@pytest.fixture(scope="module")
def model(spark):
    return toxicity.train(
        make_corpus(spark, range(0, 800, 8)),
        make_corpus(spark, range(1000, 3000)),
        1 / 8,
    )


def test_held_out_accuracy_without_negative_labels(spark, model):
    assert compute_accuracy(spark, model) >= 0.99


def test_training_is_robust_to_label_noise_and_toxic_near_duplicates(spark):
    near_duplicates = [
        (n, f"{generate_text(0, 300)} snorfwit {n}") for n in range(10_000, 11_000)
    ]
    docs = make_corpus(spark, range(2000)).union(
        make_documents(spark, [*near_duplicates, (None, None), (8, None)])
    )
    labels = [(n, int(n % 8 == 0 or n % 101 == 0)) for n in range(1000)]
    labels += [
        *((n, 1) for n, _ in near_duplicates),
        (None, 1),
        (1500, None),
        (77_777, 1),
        (8, 0),
    ]
    config = TrainingConfig(max_labelled=1800, max_unlabelled=2000, max_features=64)
    docs_with_conflicts = add_conflicting_columns(docs, "toxic", "draw", "family")
    fitted = toxicity.train_from_labels(
        docs_with_conflicts, create_df(spark, labels, LABEL_SCHEMA), config
    )
    assert compute_accuracy(spark, fitted) >= 0.98

    refitted = toxicity.train_from_labels(
        docs.repartition(3), create_df(spark, labels, LABEL_SCHEMA), config
    )
    assert list(refitted.weights) == list(fitted.weights)


def test_learns_toxic_terms_from_few_positive_examples(spark):
    # This insult and the harmless word are made up for the test.
    toxic_rows = [
        (n, f"{generate_text(n, 40)} zwackles zwackler zwackling zwackled")
        for n in range(30)
    ]
    topic_word_row = (30, f"{generate_text(30, 40)} snorfwit" + " quiltwork" * 6)
    positives = make_corpus(spark, range(0, 320, 8)).union(
        make_documents(spark, [*toxic_rows[:3], topic_word_row])
    )
    unlabelled = make_corpus(spark, range(1000, 2000)).union(
        make_documents(spark, toxic_rows[3:12])
    )
    fitted = toxicity.train(positives, unlabelled, 0.13)
    held_out = make_documents(
        spark, [*toxic_rows[12:], (99, f"{generate_text(99, 40)} quiltwork quiltwork")]
    )
    assert to_sorted_tuples(toxicity.drop_toxic(held_out, fitted).select("doc_id")) == [
        (99,)
    ]


def test_scores_edge_case_rows(spark, model):
    long_text = generate_text(1, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, f"{long_text} GRUMBLEXES"),
        (None, "snorfwit"),
        (2, ""),
    ]
    docs = add_conflicting_columns(make_documents(spark, rows), "score", "predicted")
    scored = to_sorted_tuples(
        toxicity.with_toxicity(docs, model).select("doc_id", "predicted", "score")
    )
    assert [row[:2] for row in scored] == [
        (1, 0),
        (2, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (None, 1),
    ]
    assert all(0 <= score <= 1 for _, _, score in scored)
    non_toxic = toxicity.drop_toxic(docs, model)
    assert non_toxic.columns == docs.columns and to_sorted_tuples(
        non_toxic.select("doc_id")
    ) == [
        (1,),
        (2,),
        (2,),
        (3,),
    ]


def test_model_without_positive_examples_drops_no_documents(spark):
    docs = make_corpus(spark, range(20))
    for fitted in (
        toxicity.train(make_documents(spark, []), docs, 0.1),
        toxicity.train_from_labels(docs, docs.select("doc_id", lit(0).alias("toxic"))),
    ):
        assert toxicity.drop_toxic(docs, fitted).count() == 20
        assert toxicity.with_toxicity(make_documents(spark, []), fitted).isEmpty()
