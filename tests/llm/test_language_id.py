import random
import zlib

import numpy as np
import pytest

from deskbook.llm import jobs
from deskbook.llm.gru import PAD_ID, ByteGru
from deskbook.llm.language_id import (
    identify_languages,
    label_language_spans,
    train_identifier,
)
from tests.llm.corpus import (
    SYLLABLES,
    assert_extra_columns_preserved,
    make_documents_df,
    write_corpus,
    random_prose,
    with_edge_case_rows,
)


def make_labelled_rows(count: int) -> list[tuple]:
    rng = random.Random(0)
    return [
        (n, random_prose(rng, 3, lang), lang)
        for n, lang in enumerate(rng.choices(list(SYLLABLES), [8, 3, 1], k=count))
    ]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def identifier(spark):
    return train_identifier(
        make_documents_df(
            spark, with_edge_case_rows(make_labelled_rows(200)), "draw", "n"
        ),
        90,
        steps=40,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(*(param.astype(float) for param in ByteGru.initial(3, 4, rng)))
    windows = rng.integers(0, 5, (3, 7))
    labels = rng.integers(0, 3, (3, 7))
    windows[0, 4:] = PAD_ID

    def compute_loss(model: ByteGru) -> float:
        label_probs = np.take_along_axis(
            model.probabilities(windows), labels.T[:, None], axis=1
        )[:, 0]
        return -np.log(label_probs[windows.T != PAD_ID]).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape) * (gradient != 0)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * delta})
            )
            for sign in (1, -1)
        )
        assert loss_plus != loss_minus and (
            loss_plus - loss_minus
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-5)


def test_gru_is_bidirectional_and_ignores_padding():
    network = ByteGru.initial(3, 4, np.random.default_rng(0))
    unpadded = network.probabilities(np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]))
    assert len({tuple(probs) for probs in unpadded[1].T}) == 3
    padded = network.probabilities(np.array([[1, 2, 3, PAD_ID, PAD_ID]]))
    np.testing.assert_allclose(
        padded[:, :, 0], np.pad(unpadded[:, :, 0], ((0, 2), (0, 0))), atol=1e-6
    )


def test_held_out_documents_are_classified_without_label_leakage(spark, tmp_path):
    rows = make_labelled_rows(300)
    mislabelled_rows = [
        (doc_id, text, "leak" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in rows
    ]
    actual = sorted(
        jobs.language_id(spark, write_corpus(tmp_path, mislabelled_rows)).collect()
    )
    assert [row[:3] for row in actual] == [
        (doc_id, is_held_out(doc_id), lang) for doc_id, _, lang in rows
    ]
    assert all(0.8 < row.score <= 1 for row in actual)


def test_prediction_uses_full_text_and_texts_without_letters_are_undetermined(
    spark, identifier
):
    rng = random.Random(1)
    rows = with_edge_case_rows(
        [
            (0, f"{random_prose(rng, 1000, 'south')} {random_prose(rng, 3000)}"),
            (1, random_prose(rng, 1, "east")),
        ]
    )
    actual = identify_languages(
        make_documents_df(spark, rows, "row", "Score"), identifier
    ).collect()
    assert_extra_columns_preserved(actual, "row")
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in actual}
    assert len(actual) == len(rows)
    assert predictions[0] == ("north", pytest.approx(0.77, abs=0.06))
    assert predictions[1][0] == predictions[None][0] == "east"
    assert [
        doc_id for doc_id, prediction in predictions.items() if prediction == ("und", 0)
    ] == [9000, 9001, 9002, 9004]


def test_language_spans_mark_language_boundaries(spark, identifier):
    rng = random.Random(2)
    north_text = random_prose(rng, 4)
    east_text = random_prose(rng, 4, "east")
    docs = make_documents_df(spark, [(0, None), (1, north_text + east_text), (2, "")])
    null_spans, spans, empty_spans = [
        row.lang_runs for row in label_language_spans(docs, identifier).collect()
    ]
    labels = [span.lang for span in spans for _ in range(span.start, span.end)]
    expected = ["north"] * len(north_text.encode()) + ["east"] * len(east_text.encode())
    assert (
        null_spans == empty_spans == []
        and np.mean(np.array(labels) == np.array(expected)) > 0.95
    )


def test_training_is_independent_of_partitioning(spark):
    docs = make_documents_df(spark, make_labelled_rows(100))
    baseline, repartitioned = (
        train_identifier(df, 12, steps=2) for df in (docs, docs.repartition(3))
    )
    assert baseline.languages == tuple(sorted(SYLLABLES)) and all(
        map(np.array_equal, baseline.network, repartitioned.network)
    )


@pytest.mark.parametrize(
    "lang, expected", [(None, ("und", 0)), ("north", ("north", 1))]
)
def test_handles_zero_or_one_training_language(spark, lang, expected):
    docs = make_documents_df(spark, [(0, "some words", lang)])
    assert identify_languages(docs, train_identifier(docs)).first()[-2:] == expected
