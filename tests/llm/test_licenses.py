"""Licence statements on small made-up texts."""

import re

from wheelhouse.llm import licenses

COLUMNS = "doc_id long, text string, key string, at int, found string"


def table(spark, rows):
    """Documents with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(*r, "k", 3, "f") for r in rows], COLUMNS)


def found(spark, rows):
    return {r["doc_id"]: r for r in licenses.find_licenses(table(spark, rows)).collect()}


def labels(row):
    return [s["label"] for s in row["found"]]


def test_named_licences_equal_a_plain_search(spark):
    texts = [None, "", " .,! ", "mit", "MIT License", "mit-license; MIT  license", "the mit licenses", "Émit license", "general public license " * 3,
             "x " * 5000 + "apache license", "General\nPublic\tLicense and the Apache License", "general general public license license"]
    got = found(spark, list(enumerate(texts)))
    for i, text in enumerate(texts):
        low = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        places = [(k, k + len(p.split()), label) for p, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        assert [(s["start"], s["end"], s["label"]) for s in got[i]["found"] if s["phrase"]] == sorted(places)
        assert got[i]["n_words"] == len(words)


def test_a_changed_statement_is_still_found_and_unrelated_words_are_not(spark):
    mit = next(text for label, text in licenses.STATEMENTS if label == "mit")
    words = mit.split()
    rows = [
        (1, "Copyright Ann. " + mit + " and so on."),
        (2, " ".join(words[:20] + ["gladly"] + words[20:])),  # an inserted word
        (3, " ".join(words[:12] + words[14:])),  # two words left out
        (4, " ".join(words[:12])),  # only its beginning
        (5, " ".join(words[::-1])),
        (6, "Licensed under CC BY-NC 4.0."),
        (7, "Licensed under CC BY 4.0."),
    ]
    got = found(spark, rows)
    assert [labels(got[i]) for i in range(1, 8)] == [["mit"], ["mit"], ["mit"], [], [], ["cc-by-nc-4.0"], ["cc-by-4.0"]]
    assert got[1]["found"][0]["score"] == 1.0 and (got[1]["found"][0]["start"], got[1]["found"][0]["end"]) == (2, 2 + len(licenses.templates()[14].words))
    assert 0.8 <= got[2]["found"][0]["score"] < 1.0


def test_repeated_and_odd_rows(spark):
    rows = [(1, "MIT License"), (1, "MIT License"), (1, "Apache License"), (None, "MIT License"), (None, None)]
    got = licenses.find_licenses(table(spark, rows)).collect()
    assert sorted((r["doc_id"] or 0, labels(r)) for r in got) == [(0, []), (0, ["mit"]), (1, ["apache"]), (1, ["mit"]), (1, ["mit"])]
    assert licenses.find_licenses(table(spark, [])).count() == 0


def test_stored_documents_get_their_digest(spark, sf0001):
    rows = licenses.document_licenses(spark, sf0001)
    assert rows.columns == ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    assert rows.where("n_base > 0").where("score = 1 AND first_word <= last_word AND base_labels != ''").count() == rows.where("n_base > 0").count() > 0
