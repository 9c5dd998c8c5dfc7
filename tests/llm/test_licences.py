"""Licence lookup on texts that are made up for the tests, around public licence texts."""

import textwrap

from tidemark.llm.licences import NAMES, TEXTS, known_licences, licence_matches


def test_texts_and_notices(spark):
    mit = (TEXTS / "MIT.txt").read_text(encoding="utf-8")
    rows = [
        (1, "MIT License\n\nCopyright (c) 2020 Some One\n\n" + mit),
        (2, "Copyright 1999 A. Person\n" + mit.upper().replace(",", " ,").replace("\n", "\r\n")),
        (3, "Some words.\nReleased under the MIT License.\nMore.\nThis work is licensed under the GNU General Public Licence, version 3."),
        (4, "Licensed under CC BY-NC 4.0."),
        (5, "licensed under the apache license version 2.0"),
        (6, "Text about the MIT License and others."),
        (7, None),
        (8, ""),
        (9, "x\nGPLv3\nGPL-3.0\n\n"),
        (10, mit + "One more clause."),
        (None, "ISC License"),
    ]
    got = licence_matches(spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, licence string"))
    assert {(r.doc_id, r.licence, r.whole_text, r.n_lines) for r in got.collect()} == {
        (1, "MIT", True, 1), (2, "MIT", True, 0), (3, "MIT", False, 1), (3, "GPL-3.0", False, 1), (4, "CC-BY-NC-4.0", True, 0),
        (5, "Apache-2.0", True, 0), (9, "GPL-3.0", False, 2), (None, "ISC", True, 0),
    }


def test_empty_table(spark):
    assert licence_matches(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_whole_texts_however_wrapped(spark):
    texts = {file.stem: file.read_text(encoding="utf-8") for file in TEXTS.glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "Unlicense"} <= set(texts)
    unwrapped = {k: "\n\n".join(" ".join(p.split()) for p in t.split("\n\n")) for k, t in texts.items() if "BSD" in k or k in ("ISC", "MIT", "Unlicense")}
    rows = [(k, k, t) for k, t in texts.items()]
    rows += [(f"{k} {width}", k, "\n\n".join(textwrap.fill(p, width) for p in t.split("\n\n"))) for k, t in unwrapped.items() for width in range(40, 90)]
    rows += [(f"{k} reserved", k, f"Copyright (c) 2020, Some One\nAll rights reserved.\n\n{t}") for k, t in unwrapped.items()]
    rows += [(f"{k} terms", k, texts[k].split("END OF TERMS")[0]) for k in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1")]
    rows.append(("moved", "GPL-2.0", texts["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")))
    found = licence_matches(spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id string, text string")).where("whole_text").collect()
    assert {(r.doc_id, r.licence) for r in found} == {(i, k) for i, k, _ in rows}


def test_texts_without_a_telling_word_are_no_licences(spark):
    texts = [file.read_text(encoding="utf-8") for file in TEXTS.glob("*.txt")] + [name for names in NAMES.values() for name in names]
    texts += ["_MIT_", "(isc)", "apache 2.0", "BSD-3-clause", "GPLv2", "Creative  Commons\nAttribution 4.0", "CC-BY 4.0 International", "submit", "v3", "MITRE"]
    docs = spark.createDataFrame([(i, text + end) for i, (text, end) in enumerate((t, e) for t in texts for e in ("", "\nmore"))], "doc_id long, text string")
    quick = sorted(map(tuple, licence_matches(docs).collect()))
    assert quick == sorted(map(tuple, licence_matches(docs, known_licences(spark)).collect()))
    assert len({i for i, *_ in quick}) >= len(texts) - 4
