"""Licence lookup on texts in the forms in which people write them."""

import re

from cinescope.llm.licences import END_OF_TERMS, KNOWN_TEXTS, find_licences, full_licences, licence_digests
from tests.llm.odd_rows import documents, texts

MIT = KNOWN_TEXTS[0][1]


def test_forms_of_known_texts(spark):
    body = MIT.split("\n", 2)[2]
    rows = {
        1: MIT, 2: body.lower().replace("\n", " "), 3: f"The MIT Licence (MIT)\r\n\r\nCopyright © 2001 A. Person\r\n{body}",
        4: body.replace("free of charge", "for a fee"), 5: "A story.\n  Released under the MIT Licence!\nLicensed under CC BY-NC 4.0.\nEnd.",
        6: "It was released under the MIT License.", 7: None, 8: "", 9: "...", 10: "SPDX-License-Identifier: Apache-2.0", 11: "Copyright holders met in 1999.",
    }
    got = {r.doc_id: (r.whole_text, r.licences) for r in find_licences(documents(spark, rows), licence_digests(spark)).collect()}
    found = {1: ("MIT", ["MIT"]), 2: ("MIT", ["MIT"]), 3: ("MIT", ["MIT"]), 5: (None, ["CC-BY-NC-4.0", "MIT"]), 10: ("Apache-2.0", ["Apache-2.0"])}
    assert got == {k: found.get(k, (None, [])) for k in rows}


def test_full_licences_are_found_in_other_layouts_and_not_when_altered(spark):
    texts = full_licences()
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "Unlicense"} <= {licence for licence, _ in texts}
    rows = {}
    for i, (_, text) in enumerate(texts):
        title, *paragraphs = re.split(r"\n\s*\n", text.strip())
        # Lines are joined, but for those that name a copyright owner.
        joined = [p if re.search(r"(?i)copyright.*(\d{4}|\(c\))|\(c\)", p) else " ".join(p.split()) for p in paragraphs]
        rows |= {3 * i: text, 3 * i + 1: "\r\n\r\n".join([title, *joined]).upper(), 3 * i + 2: text + "\nThe above does not apply on Sundays."}
    got = {r.doc_id: r.whole_text for r in find_licences(documents(spark, rows), licence_digests(spark)).collect()}
    assert got == {k: None if k % 3 == 2 else texts[k // 3][0] for k in rows}


def test_names_and_addresses_differ_between_copies(spark):
    texts = dict(reversed(full_licences()))
    bsd = texts["BSD-3-Clause"].replace("The Regents of the University of California", "2011, A. Person").replace("the University", "A. Person")
    moved = texts["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")
    assert moved != texts["GPL-2.0"]
    rows = {1: bsd.replace("REGENTS", "COPYRIGHT HOLDERS"), 2: moved, 3: texts["Apache-2.0"].partition(END_OF_TERMS)[0]}
    got = {r.doc_id: r.whole_text for r in find_licences(documents(spark, rows), licence_digests(spark)).collect()}
    assert got == {1: "BSD-3-Clause", 2: "GPL-2.0", 3: "Apache-2.0"}


def test_odd_rows_and_empty_tables(spark):
    digests = licence_digests(spark, [("own", "Same text"), ("other", "same, text")])
    got = find_licences(documents(spark, [*texts().items(), (1, "x"), (None, "SAME text."), (None, None)]), digests).collect()
    assert {r.doc_id: r.licences for r in got} == {k: [] for k in texts()} | {None: ["other", "own"]}
    assert len(got) == len(texts()) + 1 and {r.whole_text for r in got} == {None, "other"}
    assert find_licences(documents(spark, {}), digests).collect() == []
