"""Licence notices against a version that compares every block with every template."""

from __future__ import annotations

import random
import re

import pytest

from jobsight.llm.license_scan import NOTICES, Template, describe_notices, find_notices
from jobsight.llm.queries import LICENSE_PHRASES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _by_hand(text, templates, containment):
    """(number of words, places of phrases, matching blocks) from all blocks and all places."""
    words, places, blocks = _words(text), set(), set()
    for t in templates:
        wanted = _words(t.text)
        if t.phrase:
            places |= {(t.label, i) for i in range(len(words)) if words[i : i + len(wanted)] == wanted}
            continue
        width = 1
        while width < len(wanted):
            width *= 2
        for start in range(0, len(words), width):
            share = len(set(wanted) & set(words[start : start + 2 * width])) / len(set(wanted))
            if share >= containment:
                blocks.add((t.label, start, share))
    return len(words), sorted(places), sorted(blocks)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts around real notices: whole, changed, cut, repeated, and none."""
    draw = random.Random(11)
    filler = ["the", "of", "under", "license", "version", "2", "mit", "work", "Übung", "software", *("w%d" % i for i in range(40))]
    prose = lambda n: " ".join(draw.choice(filler) for _ in range(n))
    out = [None, "", "?!", "MIT", "Under the\nM.I.T. License", "under the MIT license, under the (MIT) license", "cc-by-nc", "CC BY\n\nNC 4.0"]
    for t in (*NOTICES, *LICENSE_PHRASES):
        words = t.text.split()
        for changed in (0, 1, len(words) // 6, len(words) // 3):
            copy = list(words)
            for i in draw.sample(range(len(words)), changed):
                copy[i] = "other"
            out.append(f"{prose(draw.randrange(70))} {' '.join(copy)} {prose(draw.randrange(70))}")
        out.append(" ".join(reversed(words)))
    out += [prose(60_000) + " " + NOTICES[0].text, "Released under the MIT License. " * 20_000, out[10], out[10]]
    return out


def test_every_block_and_place_is_found(spark, texts):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "under the mit license", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, blocks int").repartition(4)
    templates = (*LICENSE_PHRASES, *NOTICES)
    got = {r.doc_id: r for r in find_notices(docs, templates).collect()}
    assert len(got) == len(rows)
    matched = 0
    for i, text in [*enumerate(texts), (None, "under the mit license")]:
        n_words, places, blocks = _by_hand(text, templates, 0.8)
        assert got[i].n_words == n_words
        assert [tuple(p) for p in got[i].places] == places
        assert [tuple(b) for b in got[i].blocks] == blocks
        matched += bool(blocks)
    assert matched > 15


def test_description(spark):
    docs = [(1, "Released under the MIT License. Licensed under the GNU General Public License."), (2, "plain"), (3, None)]
    rows = describe_notices(find_notices(spark.createDataFrame(docs, "doc_id long, text string"), (*LICENSE_PHRASES, *NOTICES))).collect()
    assert sorted(map(tuple, rows)) == [(1, 12, 1, 1, 1, "mit", "gpl,mit", 1.0), (2, 1, 0, None, None, "", "", 0.0), (3, 0, 0, None, None, "", "", 0.0)]


def test_empty_table_and_template(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert find_notices(nothing).count() == 0
    with pytest.raises(ValueError):
        find_notices(nothing, [Template("empty", "...")])
