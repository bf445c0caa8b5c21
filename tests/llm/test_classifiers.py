import zlib

import numpy as np
import pytest

from epiroll.llm import jobs, quality_classifier, toxicity
from epiroll.llm.labelled import labelled_texts
from epiroll.llm.text import remainder_of_id

# Made-up sentences: insults are toxic, and a group is named in many toxic sentences and few others.
INSULTS = ["vile", "rotten", "stupid"]


def sentences():
    rows = []
    for k in range(400):
        filler = f"w{k % 37} v{k % 11} thing{k % 5}"
        rows.append((f"{INSULTS[k % 3]} muslims {filler}", 1) if k % 4 == 0 else (f"{'men' if k % 8 == 1 else 'we'} like {filler}", 0))
    return rows


def test_swapped_names_stop_counting_against_neutral_texts():
    neutral, insult = "muslims like thing1", "vile men thing1"
    plain, fair = toxicity.fit(sentences(), penalty=0), toxicity.fit(sentences(), penalty=20)
    assert plain.scores([neutral])[0] > 0.3 > fair.scores([neutral])[0]
    assert fair.scores([insult])[0] > 0.3


def test_counterfactuals_replace_one_name():
    swapped = toxicity._counterfactuals({b"the", b"women,"})
    assert swapped[0] == {b"the", b"people"} and all(b"women," not in s and len(s) == 2 for s in swapped)


@pytest.mark.parametrize("model", [toxicity, quality_classifier])
def test_odd_training_data_and_texts(model, odd_docs, no_docs):
    for texts in ([], [("one label only", 1)], [("", 0), ("good words here", 1), ("", 1)]):
        scores = model.fit(texts).scores([None, "", " \n", "x" * 100_000, "good words"])
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    fitted = model.fit(sentences())
    assert odd_docs.select(fitted.score(odd_docs.text).alias("s")).where("s BETWEEN 0 AND 1").count() == odd_docs.count()
    assert no_docs.select(fitted.score(no_docs.text)).count() == 0


def test_labelled_rows_are_bounded_and_leave_out_held_out_ones(spark, odd_docs):
    labels = spark.createDataFrame([(k, k % 2, "y") for k in range(9)] + [(None, 1, "y"), (1, None, "y")], "doc_id long, toxic int, text string")
    held_out = remainder_of_id("doc_id", 4) == 2
    texts = labelled_texts(odd_docs, labels, "toxic", ~held_out, 100)
    ids = [k for k in (1, 2, 3, 3, 3, 4, 5, 6, 7, 8) if zlib.crc32(str(k).encode()) % 4 != 2]
    assert len(texts) == len(ids)
    assert len(labelled_texts(odd_docs, labels.where("doc_id <> 3"), "toxic", ~held_out, 2)) <= 2


@pytest.mark.parametrize("job, label, recall, precision", [
    (jobs.toxicity_scores, "toxic", 0.5, 0.8), (jobs.quality_scores, "quality", 0.95, 0.85),
])
def test_held_out_accuracy(spark, mid_dir, job, label, recall, precision):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    rows = np.array(job(spark, mid_dir).where("held_out").join(labels, "doc_id").select("predicted", label).collect())
    hits = (rows[:, 0] & rows[:, 1]).sum()
    assert hits >= recall * rows[:, 1].sum() and hits >= precision * rows[:, 0].sum()
