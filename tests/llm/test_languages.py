"""Language prediction on held-out texts of made-up languages."""
import numpy as np

from foldwise.llm import languages

# Syllables of four made-up languages, in two families of two that share most of theirs.
NORTH = ["ka", "tor", "ven", "ull", "sk", "bre", "hof", "ig"]
SOUTH = ["ño", "lia", "çé", "rà", "mo", "ita", "ero", "zu"]
SYLLABLES = {"n1": NORTH + ["ask", "end"], "n2": NORTH + ["ött", "yr"], "s1": SOUTH + ["gli", "api"], "s2": SOUTH + ["oux", "eau"]}


def made_up(name, random, words):
    return " ".join("".join(random.choice(SYLLABLES[name], random.integers(1, 5))) for _ in range(words))


def labelled(spark, seed, count, words):
    random = np.random.default_rng(seed)
    rows = [(seed * 100_000 + i, made_up(name, random, words), name, 7) for i in range(count) for name in SYLLABLES]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")


def test_held_out_texts_get_their_language(spark):
    model = languages.learn_languages(labelled(spark, 1, 80, 40), sample=60)
    assert model.families == [("n1", "n2"), ("s1", "s2")]
    assert [duel for duel in model.duels] == [(-1, 0, 1), (0, 0, 1), (1, 0, 1)]
    got = languages.predict_languages(labelled(spark, 2, 50, 30), model)
    assert got.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    rows = got.collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_texts(spark):
    train = labelled(spark, 1, 30, 40)
    odd = spark.createDataFrame([(1, None, "n1"), (2, "", "n1"), (3, "12 ## \n", "n1"), (4, "katorven ull", None)],
                                "doc_id long, text string, lang string")
    model = languages.learn_languages(train.drop("score").unionByName(odd))
    long = made_up("s2", np.random.default_rng(3), 60_000)
    docs = odd.unionByName(spark.createDataFrame([(5, long, None), (5, long, None), (6, "KATORVEN! ULLBREIG? 77", None)], odd.schema))
    got = [(r["doc_id"], r["lang_pred"], r["score"]) for r in languages.predict_languages(docs, model).orderBy("doc_id").collect()]
    assert got[:3] == [(i, "und", 0.0) for i in (1, 2, 3)]
    assert got[4] == got[5] and got[4][1] == "s2" and got[6][1] in ("n1", "n2")
    assert languages.predict_languages(docs.limit(0), model).count() == 0


def test_no_or_one_language_to_learn(spark):
    train = labelled(spark, 1, 5, 10)
    for rows, expected in ((train.limit(0), "und"), (train.where("lang = 'n2'"), "n2")):
        model = languages.learn_languages(rows)
        assert {r["lang_pred"] for r in languages.predict_languages(train, model).collect()} == {expected}


def test_duels_are_separated():
    random = np.random.default_rng(4)
    rows = random.normal(size=(200, 5))
    sides = np.where(rows @ [1.0, -2, 0.5, 0, 1] + 0.3 > 0, 1, -1)
    weights = languages.separate(rows, sides)
    assert np.mean(np.sign(rows @ weights[:-1] + weights[-1]) == sides) > 0.97
