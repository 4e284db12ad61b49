"""Clustering, conversation repair and license scans against plain versions of their work.

All conversations, vectors and texts here are made up for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from conftest import data_dir
from flashgrid.llm import conversation_repair, jobs, license_scan, orchard
from flashgrid.llm.license_templates import PHRASES, TEMPLATES


def plain_clusters(rows, clusters, rounds, dimensions, seed="2"):
    """Assign by all distances; ``rows`` are pairs of a key and a vector."""
    kept = {k: [int(np.floor(256 * float(x))) for x in v] for k, v in rows if v is not None and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda k: hashlib.sha256(f"{seed}:{k}".encode()).hexdigest())[:clusters]
    centroids = [kept[k] for k in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        own = {k: nearest(v)[1] for k, v in kept.items()}
        for c in set(own.values()):
            mine = [kept[k] for k in kept if own[k] == c]
            centroids[c] = [sum(x) // len(mine) for x in zip(*mine)]
    return {k: nearest(v)[::-1] for k, v in kept.items()}, centroids


def test_clusters_equal_a_search_of_all_centroids(spark):
    some = random.Random(1)
    rows = [(k, [some.choice([0.0, 0.25, -0.5, 1.0]) + some.choice([0, 0, some.random()]) for _ in range(4)]) for k in range(700)]
    rows += [(700, None), (701, [1.0]), (702, [1.0, None, 0.0, 0.0]), (703, [float("nan")] * 4), (704, [float("inf"), 0.0, 0.0, 0.0]), (705, rows[0][1])]
    options = orchard.Clustering(clusters=23, rounds=3, dimensions=4)
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, cluster string").repartition(7)
    found, centroids = orchard.cluster_vectors(table, options)
    want, want_centroids = plain_clusters(rows, 23, 3, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == want
    assert centroids.tolist() == want_centroids


def test_clusters_of_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (None, [0.0, 3.0])], "vec_id long, embedding array<float>")
    options = orchard.Clustering(clusters=5, rounds=2, dimensions=2)
    assert sorted((str(r.vec_id), r.cluster) for r in orchard.cluster_vectors(rows, options)[0].collect()) == [("1", 1), ("2", 1), ("None", 0)]
    found, centroids = orchard.cluster_vectors(rows.where("false"), options)
    assert found.columns == ["vec_id", "cluster", "distance"] and found.count() == len(centroids) == 0
    with pytest.raises(ValueError, match="clusters"):
        orchard.cluster_vectors(rows, orchard.Clustering(clusters=0))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_embedding_clusters(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet").select("vec_id", "embedding").toPandas()
    want, centroids = plain_clusters(list(rows.itertuples(index=False)), 40, 5, 64)
    found = jobs.cluster_embeddings(spark, data_dir(scale)).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == want
    sums = [sum(d for c, d in want.values() if c == k) for k in range(40)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert all((r.cluster_inertia, r.inertia, r.centroid_sha256) == (sums[r.cluster], sum(sums), digests[r.cluster]) for r in found)


def plain_repair(rows):
    """The cheapest edits by trying all, from the last row to the first; rows are (turn, role, text) in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        end = re.sub(r"[\x20\x09-\x0d]", "", text)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    ends = [{"": (0, "", ""), "a": (0, "", "")}]

    def inserted(best):
        for _ in range(3):
            for state in after:
                for role in after[state].replace("s", ""):
                    if role in best:
                        cost, letters, text = best[role]
                        name = {"u": "user", "a": "assistant"}[role]
                        best[state] = min(best.get(state, (9e9,)), (cost + 3, "I" + letters, f"{name}:\n{text}"))
        return best

    inserted(ends[0])
    for (_, role, text), fault in list(zip(rows, faults))[::-1]:
        last, best = ends[-1], {}
        for state in after:
            ways = [(last[state][0] + 4, "D" + last[state][1], last[state][2])] if state in last else []
            more = 3 if fault == "truncated" else 0
            for to in after[state] if fault in (None, "truncated") else "":
                if to in last and to == role[:1]:
                    ways.append((last[to][0] + more, "K" + last[to][1], f"{role}:{text}\n{last[to][2]}"))
                if to in last and to != "s":
                    ways.append((last[to][0] + more + 3, "R" + last[to][1], f"{ {'u': 'user', 'a': 'assistant'}[to]}:{text}\n{last[to][2]}"))
            if ways:
                best[state] = min(ways)
        ends.append(inserted(best))
    cost, audit, text = ends[-1][""]
    turns = {t for t, *_ in rows if t is not None}
    initials = [role[:1] for _, role, _ in rows]
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), "cost": cost, "audit": audit,
        "repaired_sha256": hashlib.sha256(text[:-1].encode()).hexdigest(),
    }


def made_conversations(count, length):
    some, made = random.Random(4), {}
    for key in range(count):
        made[key] = [(some.choice([turn, turn, turn + 1]), some.choice(["user", "assistant", "system", "tool", ""]) if some.random() < 0.4 else ["user", "assistant"][turn % 2],
                      some.choice(["Yes.", "No", " \t", "", "Why?", f"Text {turn}."])) for turn in range(some.randint(1, length))]
        made[key].sort()
    return made


@pytest.mark.parametrize("held", [conversation_repair.HELD, 500])
def test_conversation_repairs_are_the_cheapest(spark, held):
    made = made_conversations(400, 14)
    rows = spark.createDataFrame([(key, *row, "clash") for key, own in made.items() for row in own], "conv_id long, turn long, role string, text string, edit string")
    found = {r.conv_id: r.asDict() for r in conversation_repair.reports(rows.repartition(5), held).collect()}
    assert {k: {n: v for n, v in r.items() if n != "conv_id"} for k, r in found.items()} == {k: plain_repair(own) for k, own in made.items()}
    edits = conversation_repair.repair(rows, held).collect()
    for key, own in made.items():
        mine = sorted((e for e in edits if e.conv_id == key), key=lambda e: e.step)
        assert "".join(e.edit for e in mine) == found[key]["audit"]
        assert re.fullmatch("(s?(ua)+)?", "".join(e.role[0] for e in mine if e.edit != "D"))
        assert [(e.turn, e.given_role, e.text) for e in mine if e.edit != "I"] == own


def test_odd_conversations(spark):
    schema = "conv_id string, turn int, role string, text string"
    rows = [(None, None, None, None), (None, 2, "user", "Hello."), ("x", 5, "assistant", "Hi."), ("x", None, "user", "Hello?"), ("x", 5, "assistant", "Hi.")]
    found = {r.conv_id: r for r in conversation_repair.reports(spark.createDataFrame(rows, schema)).collect()}
    assert (found["x"].audit, found["x"].cost, found["x"].gaps, found["x"].duplicate) == ("KKD", 4, 0, 1)
    assert (found[None].audit, found[None].blank) == ("DKI", 1)
    for empty in (conversation_repair.repair, conversation_repair.reports):
        assert empty(spark.createDataFrame([], schema)).count() == 0


def plain_phrases(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text)
    places = [(k, label) for label, (phrase,) in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
    firsts = [k for k, _ in places]
    return len(words), len(places), min(firsts, default=None), max(firsts, default=None), ",".join(sorted({label for _, label in places}))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_license_names_in_documents(spark, scale):
    texts = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text").collect()
    found = jobs.document_licenses(spark, data_dir(scale)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == {t.doc_id: plain_phrases(t.text) for t in texts}
    assert all(set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found)
    assert any(r.labels != r.base_labels for r in found)


def filled_in(template, optional):
    """A text that a template accepts, with or without its optional regions."""
    while "<<beginOptional>>" in template:
        template = re.sub(r"<<beginOptional>>((?:(?!<<beginOptional>>).)*?)<<endOptional>>", r"\1" if optional else " ", template, flags=re.S)
    return re.sub(r'<<var;match="([^"]*)">>', lambda m: "the made up holders" if "{" in m[1] else m[1].split("|")[-1], template)


def labels_of(spark, texts, **options):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    rows = docs.select("doc_id", license_scan.licenses(**options).alias("s")).orderBy("doc_id").collect()
    return [[(f.label, f.first, f.after) for f in r.s.found if not f.phrase] for r in rows], [r.s for r in rows]


@pytest.mark.parametrize("optional", [True, False])
def test_license_templates_accept_their_texts(spark, optional):
    texts = {(label, k): filled_in(t, optional) for label, own in TEMPLATES.items() for k, t in enumerate(own)}
    noise = "something else before, "
    found, scores = labels_of(spark, [noise + t.upper().replace("\n", " * ") + " and after" for t in texts.values()])
    assert all(label in {f[0] for f in own} for (label, _), own in zip(texts, found))
    assert all(0.4 < s.score < 1 for s in scores)
    # A changed word of the mandatory wording ends the match.
    words = [re.findall("[A-Za-z0-9]+", t) for t in texts.values()]
    broken, _ = labels_of(spark, [" ".join([*w[:2], "changed", *w[3:]]) for w in words])
    assert all(not own or label not in {f[0] for f in own if f[1] == 0} for (label, _), own in zip(texts, broken))


def test_templates_of_ones_own(spark):
    template = {"mine": ['use <<beginOptional>>it <<beginOptional>>very<<endOptional>> well<<endOptional>> as <<var;match=".{1,3}|nobody">> says']}
    texts = ["Use as we says", "use it well as a b c says!", "use it very well as nobody says", "use it as we says", "use as says", "use as a b c d says", None, "", "use", "é use as é says"]
    found, scores = labels_of(spark, texts, templates=template, phrases={})
    assert [own[0][1:] if own else None for own in found] == [(0, 4), (0, 8), (0, 7), None, None, None, None, None, None, (1, 5)]
    assert [s.score for s in scores[:2]] == [1.0, 1.0] and scores[6].n_words == 0
    for bad in ('<<var;match=".{1,3}">> x', "<<beginOptional>>x", "x <<endOptional>>", "", "<<beginOptional>>x<<endOptional>>"):
        with pytest.raises(ValueError):
            license_scan.TemplateAutomaton({}, {"bad": [bad]})
