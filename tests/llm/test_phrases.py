import random
import re
from collections import Counter, defaultdict

import pytest

from tallyspark.llm import phrases as p


def by_hand(docs, least, best):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for k in range(1, 6):
                counts[lang].update(tuple(found[i:i + k]) for i in range(len(found) - k + 1))
    out = []
    for lang, count in counts.items():
        frequent = {g: n for g, n in count.items() if len(g) > 1 and n >= least}
        inside = {part for g, n in frequent.items() for i in range(len(g)) for j in range(i + 2, len(g) + 1)
                  if (part := g[i:j]) != g and n >= count[part]}
        rows = []
        for g, a in frequent.items():
            if g not in inside:
                score, k = min((1000 * a * words[lang] // (count[g[:k]] * count[g[k:]]), k) for k in range(1, len(g)))
                rows.append((-score, -a, " ".join(g).encode(), count[g[:k]], count[g[k:]]))
        out += [(lang, rank, text.decode(), -a, l, r, words[lang], -score)
                for rank, (score, a, text, l, r) in enumerate(sorted(rows)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("sampled", [2, 1000])
def test_collocations_equal_plain_counting(spark, sampled):
    draw = random.Random(5)
    vocabulary = ["The", "of", "été", "ÉTÉ", "a-b", "x", *(f"w{i}" for i in range(25))]
    gaps = [" "] * 12 + ["  ", " \t", ". ", ",", "\n", "!?", "\r\n", " "]
    def text(n):
        return "".join(w + draw.choice(gaps) for w in draw.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=n))
    docs = [(i, text(draw.choice((1, 5, 60))), draw.choice(["en", "en", "de", None, ""])) for i in range(500)]
    docs += [(i, "one fixed phrase of words", "en") for i in range(40)] + [(None, None, "en"), (7, "", None), (8, text(20_000), "long")]
    frame = spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, text string, lang string, n int").repartition(3)
    expected = by_hand([(i, t, "" if lang == "" else lang) for i, t, lang in docs if lang != ""]
                       + [(i, t, "<none>") for i, t, lang in docs if lang == ""], 20, 300)
    found = p.collocations(frame, least=20, best=300, sampled=sampled)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted((r[0] or "<none>", *r[1:]) for r in found.collect()) == expected
    assert any(row[2] == "one fixed phrase of words" for row in expected)


def test_no_documents_have_no_phrases(spark):
    docs = spark.createDataFrame([(1, None, None)], "doc_id long, text string, lang string")
    assert p.collocations(docs).count() == 0 and p.collocations(docs.limit(0)).count() == 0
