"""Test license matching against dense vectors, and license inheritance in a synthetic file tree."""

import math
import re
import textwrap
from collections import Counter

import pytest

from creditcue.llm.license_templates import NOTICES, build_license_templates
from creditcue.llm.licenses import TEMPLATE_SCHEMA, match_templates, scan_licenses
from tests.llm.corpus import LONG_TEXT, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df

FILE_SCHEMA = "doc_id long, path string, text string"
MIT = "Released under the MIT License."
GPL = "Licensed under the GNU GPL, version 2.0"


def run_license_scan(spark, files, templates_df=None):
    files_df = with_conflicting_columns(create_df(spark, FILE_SCHEMA, files))
    result_df = scan_licenses(files_df, templates_df or build_license_templates(spark))
    return result_df.select("doc_id", "license", "origin", "license_path")


def test_cosine_similarity_matches_dense_reference(spark):
    templates = build_license_templates(spark).collect()

    def count_terms(text):
        return Counter(re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)?", text.lower()))

    doc_freq = Counter(
        term
        for _, term in {
            (name, t) for name, text in templates for t in count_terms(text)
        }
    )
    num_licenses = len({row.license for row in templates})

    def compute_unit_vector(text):
        weights = {
            term: (1 + math.log(count))
            * math.log1p(num_licenses / max(doc_freq[term], 1))
            for term, count in count_terms(text).items()
        }
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    def find_best_match(passage):
        similarities = [
            (
                sum(
                    weight * compute_unit_vector(text)[term]
                    for term, weight in compute_unit_vector(passage).items()
                ),
                name,
            )
            for name, text in templates
        ]
        return max(similarities)[1], round(max(similarities)[0], 6)

    passages = [
        MIT,
        GPL,
        NOTICES["BSD-3-Clause"],
        "My driving license is version 3 of 3",
    ]
    passages_df = create_df(
        spark, "passage string", [(passage,) for passage in [*passages, MIT, "zzz"]]
    )
    result_df = match_templates(passages_df, build_license_templates(spark)).select(
        "license", "cosine"
    )
    assert_same_rows(result_df, map(find_best_match, passages))


@pytest.mark.usefixtures("large_table_plans")
def test_file_inherits_nearest_license_unless_it_has_own_notice(spark):
    notice = textwrap.fill(f"Copyright 2020 Ann Example. {NOTICES['Apache-2.0']}")
    gpl_mentioning_agpl = (
        f"{NOTICES['GPL-3.0']}\n\nUse with the GNU Affero General Public License."
    )
    files = [
        (
            1,
            "r/LICENSE",
            f"Copyright. All rights reserved.\n\n{textwrap.fill(NOTICES['MIT'])}",
        ),
        (2, "r/a/b/deep.py", generate_text(1, 50)),
        (3, "r/lib/copying.md", gpl_mentioning_agpl),
        (4, "r/lib/x/near.py", "You need a license to fish in this old river."),
        (5, "r/lib/own.py", f"{textwrap.indent(notice, '# ')}\nimport os"),
        (6, "r/library/other.py", ""),
        (7, "r/odd/LICENSE", "Ask Ann."),
        (8, "r/odd/hidden.py", ""),
        (9, "s/license.py", "def check(): pass"),
    ]
    expected = [
        (1, "MIT", "own", "r/LICENSE"),
        (2, "MIT", "inherited", "r/LICENSE"),
        (3, "GPL-3.0", "own", "r/lib/copying.md"),
        (4, "GPL-3.0", "inherited", "r/lib/copying.md"),
        (5, "Apache-2.0", "own", "r/lib/own.py"),
        (6, "MIT", "inherited", "r/LICENSE"),
        (7, "NOASSERTION", "own", "r/odd/LICENSE"),
        (8, "NOASSERTION", "inherited", "r/odd/LICENSE"),
        (9, None, None, None),
    ]
    assert_same_rows(run_license_scan(spark, files), expected)


def test_edge_case_rows_and_tied_templates(spark):
    templates_df = create_df(
        spark, TEMPLATE_SCHEMA, [("B", MIT), ("A", MIT), ("C", None), (None, MIT)]
    )
    files = [
        (1, "LICENSE", MIT),
        (1, "LICENSE", MIT),
        (None, "a//b/", None),
        (None, "", ""),
    ]
    files += [(2, None, "text"), (3, None, f"{LONG_TEXT}\n{MIT}")]
    expected = [(1, "A", "own", "LICENSE")] * 2 + [
        (None, "A", "inherited", "LICENSE")
    ] * 2
    expected += [(2, None, None, None), (3, "A", "own", None)]
    assert_same_rows(run_license_scan(spark, files, templates_df), expected)


def test_no_files_and_no_templates(spark):
    assert run_license_scan(spark, []).count() == 0
    empty_templates_df = create_df(spark, TEMPLATE_SCHEMA, [])
    assert_same_rows(
        run_license_scan(spark, [(1, "a.py", MIT)], empty_templates_df),
        [(1, None, None, None)],
    )


def test_detects_each_template_but_ignores_incidental_keywords(spark):
    custom_template = ("Own", "Share this freely, and buy Ann a tea.")
    templates = [*map(tuple, build_license_templates(spark).collect()), custom_template]
    cases = [*templates, (None, "Komm mit."), (None, "Nd of the.")]
    files = [
        (n, None, f"{generate_text(n, 40)}\n{text}")
        for n, (_, text) in enumerate(cases)
    ]
    result_df = run_license_scan(
        spark, files, create_df(spark, TEMPLATE_SCHEMA, templates)
    )
    assert_same_rows(
        result_df.select("doc_id", "license"), enumerate(name for name, _ in cases)
    )


def test_wrapped_notices_match_fully_without_comment_prefixes(spark):
    filler = generate_text(1, 400)
    layouts = [
        '"""{}\n"""\n' + filler,
        filler + "\n<!--\n{}\n-->\n" + filler,
        filler + "\n\n{}\n",
    ]
    cases = [
        (name, layout.format(textwrap.fill(notice, width, break_long_words=False)))
        for name, notice in NOTICES.items()
        for width in (20, 72, 80)
        for layout in layouts
    ]
    files_df = create_df(
        spark,
        FILE_SCHEMA,
        [(n, f"r/{n}.py", text) for n, (_, text) in enumerate(cases)],
    )
    result_df = scan_licenses(files_df, build_license_templates(spark)).select(
        "doc_id", "license", "similarity"
    )
    assert_same_rows(result_df, [(n, name, 1.0) for n, (name, _) in enumerate(cases)])


def test_detects_reworded_bsd_third_clause_in_separate_paragraph(spark):
    # The copyright holder is fictional.
    notice = NOTICES["BSD-3-Clause"].replace("the copyright holder", "Acme Widgets")
    header = "\n\n".join(
        textwrap.fill(clause, 72) for clause in re.split(r"(?<=[.:]) ", notice)
    )
    result_df = run_license_scan(
        spark, [(1, "a.c", f"/*\n{header}\n*/\n{generate_text(1, 400)}")]
    )
    assert_same_rows(result_df, [(1, "BSD-3-Clause", "own", "a.c")])
