"""Tests for main-text extraction by wrapper induction, using synthetic sites."""

import html
import json
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapfleet.llm import queries, wrapper
from snapfleet.llm.html_extraction import extract_main_text
from snapfleet.llm.html_tree import parse_page
from snapfleet.llm.tree_matching import (
    Shape,
    align_slots,
    simple_tree_matching,
    text_hash,
)
from tests.fleets import sha1
from tests.helpers import formatted_plan, recorded_writes, table_rows, collect_tuples
from tests.llm.corpora import sort_by_repr, prose, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
BOILERPLATE_NOTICE = (
    "This made-up notice stands on every page of the site, and is longer than many an article. "
    * 6
)
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{links}</nav><main><article><header><h1>{title}</h1></header>
        {body}<div class="ad-slot">{noise}</div><form>{noise}<button>Go</button></form></article>
        <section id="comments"><article><p>{noise}</p></article></section></main><aside>{noise}</aside>""",
    "unnamed": """<div>{links}</div><div><p>{notice}</p></div>{banner}<div><h1>{title}</h1>{body}
        <p>Please tell your friends.</p></div><div>{noise}</div>""",
    "opaque": """<div class=a1><h1>Site</h1>{links}</div><div class=b><h1>{title}</h1><div class=c>{body}
        <div class=d>{notice}</div><ul class=e><li>{links}</ul></div>{remarks}</div>""",
    "sections": """<div class=top>{links}</div><main><h1>{title}</h1><section id=intro>{lead}</section>
        <section id=related-work>{rest}</section><div id=talk>{remarks}</div></main><div><p>{noise}</div>""",
    "states": """<nav>{links}</nav><article class="post comments-open"><h2>{title}</h2>{body}
        <div class=ad-leaderboard><p>{noise}</div><section class=comments-area><p>{noise}</section></article>""",
    "unclosed": "<div>" * 150
    + "<nav>{links}</nav><article><h1>{title}</h1>{body}<p class=comment>{noise}</article>",
    "tables": """<form><table><tr><td>{links}<td><h1>{title}</h1>{body}<td>{noise}<tr><td>{notice}</table></form>""",
}


def make_site(layout: str, n_pages: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate (HTML, expected text) pairs for a site with the given layout."""
    rng, pages = random.Random(seed), []

    def random_text(n_words: int) -> str:
        return " ".join(prose(rng, n_words))

    for _ in range(n_pages):
        blocks = [
            random_text(5),
            *(random_text(rng.randint(10, 30)) for _ in range(rng.randint(2, 5))),
        ]
        parts = {
            "title": blocks[0],
            "body": "".join(f"<p>{block}</p>" for block in blocks[1:]),
            "lead": f"<p>{blocks[1]}</p>",
            "rest": "".join(f"<p>{block}</p>" for block in blocks[2:]),
            "links": "".join(f'<a href="/{word}">{word}</a>' for word in prose(rng, 6)),
            "banner": "<div><h2>Sale</h2></div>" * rng.randint(0, 1),
            "remarks": "".join(
                f"<div class=r><p>{random_text(25)}</p></div>"
                for _ in range(rng.randint(0, 3))
            ),
        }
        pages.append(
            (
                LAYOUTS[layout].format(
                    noise=random_text(9), notice=BOILERPLATE_NOTICE, **parts
                ),
                "\n\n".join(blocks),
            )
        )
    return pages


def expected_articles(*pages: str) -> list[str]:
    """Extract the main text of one site's pages in memory, as a reference for the Spark implementation."""
    trees = list(map(parse_page, pages))
    outlines = list(map(wrapper.outline, trees))
    skeleton_counts = Counter(outline[:2] for outline in outlines)
    pivots = dict(
        sorted(
            skeleton_counts,
            key=lambda pair: (-skeleton_counts[pair], sha1(pair[1].encode())),
            reverse=True,
        )
    )
    slots = [
        align_slots(Shape.parse(skeleton), Shape.parse(pivots[layout]))
        for layout, skeleton, *_ in outlines
    ]
    tree_hashes = (
        text_hash(json.dumps(tree, ensure_ascii=False, separators=(",", ":")))
        for tree in trees
    )
    distinct_pages = [
        page
        for _, page in sorted(
            dict(zip(tree_hashes, zip(trees, outlines, slots))).items()
        )
    ]

    slot_stats = defaultdict(Counter)
    text_counts = defaultdict(Counter)
    seen = set()
    for tree, (*_, texts, blocks), page_slots in distinct_pages:
        for position, n_blocks in Counter(blocks).items():
            slot_stats[page_slots[position]].update(n_blocks=n_blocks, n_pages=1)
        for position, text, _, is_first, n_chars, n_linked, _ in (
            texts if is_original(tree, seen) else []
        ):
            slot_stats[page_slots[position]].update(
                n_pages=int(is_first), n_chars=n_chars, n_linked=n_linked
            )
            text_counts[page_slots[position]][text] += 1
    for slot, counts in text_counts.items():
        text_counts[slot] = {
            text: n
            for text, n in counts.items()
            if n >= max(2, 0.8 * slot_stats[slot]["n_pages"])
        }
    for _, (*_, texts, _), page_slots in distinct_pages:
        for position, text, block, *_, weight in texts:
            weight *= (
                1
                if text in text_counts[page_slots[position]]
                else wrapper.VARYING_WEIGHT
            )
            slot_stats[page_slots[block]]["prose"] += weight

    def summarize_slot(slot: int) -> dict:
        return {
            "sums": slot_stats[slot],
            "constants": [
                {"text": text, "n_holders": n} for text, n in text_counts[slot].items()
            ],
        }

    return [
        wrapper.main_text(tree, list(map(summarize_slot, page_slots)))
        for tree, page_slots in zip(trees, slots)
    ]


def is_original(tree, seen: set) -> bool:
    blocks = wrapper.block_fingerprints(tree)
    new_phrase_counts = [0]
    for n_phrases, fingerprints in blocks:
        new_phrase_counts += [n_phrases] * seen.isdisjoint(enumerate(fingerprints))
        seen.update(enumerate(fingerprints))
    return max(new_phrase_counts) >= 4 or sum(new_phrase_counts) > 0.2 * sum(
        n_phrases for n_phrases, _ in blocks
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate_and_keeps_article(layout):
    pages, articles = zip(*make_site(layout, 12))
    assert expected_articles(*pages) == list(articles)


def brute_force_tree_matching(pivot, shape) -> int:
    if pivot.label != shape.label:
        return 0
    prev_row = [0] * (len(shape.children) + 1)
    for child in pivot.children:
        row = [0]
        for i, other in enumerate(shape.children):
            row.append(
                max(
                    row[i],
                    prev_row[i + 1],
                    prev_row[i] + brute_force_tree_matching(child, other),
                )
            )
        prev_row = row
    return prev_row[-1] + 1


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                ["<div>", "<div id=a>", "<ul>", "</div>", "</ul>", "<p>", "x"]
            ),
            min_size=20,
        )
    )
)
def test_tree_matching_agrees_with_brute_force(pages):
    shapes = [Shape.of(parse_page("".join(page))) for page in pages]
    for pivot, shape in zip(shapes, shapes[1:]):
        slots = align_slots(shape, pivot)
        n_pairs = brute_force_tree_matching(pivot, shape)
        assert (
            simple_tree_matching(pivot, shape, {})
            == n_pairs
            <= len({*slots} & {*align_slots(pivot, pivot)})
        )
        assert len(set(slots)) == len(list(shape.walk()))


def test_aligns_pages_with_thousands_of_distinct_block_ids():
    rng = random.Random(5)
    shared_ids, *ids_per_page = (
        ["".join(rng.choices("bcdfghjklm", k=12)) for _ in range(4000)]
        for _ in range(4)
    )
    notices = "".join(f"<div id={name}>notice</div>" for name in shared_ids)
    pages = [
        f"<article>{notices}" + "".join(f"<div id={name}>{name}</div>" for name in ids)
        for ids in ids_per_page
    ]
    assert expected_articles(*pages) == ["\n\n".join(ids) for ids in ids_per_page]


@pytest.mark.parametrize("n_teasers", [1, 11, 12, 13, 400])
@pytest.mark.parametrize("first_tag", ["h1", "p"])
def test_excludes_any_number_of_teasers(n_teasers, first_tag):
    rng = random.Random(n_teasers)
    articles = [[" ".join(prose(rng, 25)) for _ in range(3)] for _ in range(8)]
    pages = [
        "<div><{0}>{1}</{0}><p>{2}<p>{3}</div>".format(first_tag, *blocks)
        + "".join(f"<div><p>{' '.join(prose(rng, 12))}</div>" for _ in range(n_teasers))
        for blocks in articles
    ]
    assert expected_articles(*pages) == ["\n\n".join(blocks) for blocks in articles]


@pytest.mark.parametrize(
    "part",
    [
        "<section id={}><h2>{}</h2><div><p>{}</div></section>",
        "<div id={}><h2>{}</h2><p>{}</div>",
    ],
)
def test_keeps_all_article_sections_regardless_of_length(part):
    rng, pages, articles = random.Random(7), [], []
    for _ in range(9):
        sizes = {
            "intro": 12,
            "method": 400,
            rng.choice(["results", "social-life", "share-price"]): 15,
        }
        sections = [
            (name, " ".join(prose(rng, 3)), " ".join(prose(rng, size)))
            for name, size in sizes.items()
        ]
        pages.append(
            f"<div class=text>{''.join(part.format(*section) for section in sections)}</div><div>{BOILERPLATE_NOTICE}</div>"
        )
        articles.append(
            "\n\n".join(block for _, *blocks in sections for block in blocks)
        )
    assert expected_articles(*pages) == articles


def test_alignment_is_partitioned_by_site_and_shape(spark):
    rng, rows, articles = random.Random(8), [], {}
    for n in range(2000):
        sections = {
            name: " ".join(prose(rng, 20)) for name in prose(rng, 4, "ka lo mi")
        }
        page = "".join(
            f"<section id={name}><p>{text}</section>" for name, text in sections.items()
        )
        rows.append((n, "https://wiki.example.org", f"<nav></nav><div>{page}</div>"))
        articles[n] = "\n\n".join(sections.values())
    with recorded_writes(spark) as writes:
        assert (
            dict(
                collect_tuples(
                    extract_main_text(table(spark, rows, PAGES_SCHEMA)),
                    "page_id",
                    "text",
                )
            )
            == articles
        )
    (alignment_plan,) = (
        plan for plan in map(formatted_plan, writes) if "MapInArrow" in plan
    )
    assert re.search(
        r"hashpartitioning\(site#\w+, shape#\w+, \d+\), REPARTITION_BY_NUM",
        alignment_plan,
    )


def test_single_page_is_insufficient_to_detect_unmarked_boilerplate():
    ((page, article),) = make_site("unnamed", 1)
    assert expected_articles(page) != [article]


def test_near_duplicates_and_shared_lines_are_not_treated_as_boilerplate():
    render_page = "<title>T</title><article><h1>T</h1><p>The same long opening of one article.<p>{}</article>".format
    assert expected_articles(*map(render_page, "abcde")) == [
        f"T\n\nThe same long opening of one article.\n\n{n}" for n in "abcde"
    ]
    pages = [
        f"<article><h1>{n}</h1><p>own {n}" + "<p>a quotation" * (n % 2)
        for n in range(20)
    ]
    assert sum("a quotation" in text for text in expected_articles(*pages)) == 10


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&#233;&#x1F600; &lt;p&gt;\n\t c",
            "a &amp; b é😀 <p> c",
        ),
        (
            "<P>one<B>word</b> <i>two<p>next<br>line<br> <br>block<hr>last",
            "oneword two\n\nnext line\n\nblock\n\nlast",
        ),
        (
            '<script>var t="</p><p>no";</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul></div></p>e", "a\n\nb\n\nc\n\nd\n\ne"),
        (
            '<p>a <span class="ad">b <span>c</span> d</span>e<p hidden>f<p style="display: none">g',
            "a e",
        ),
        ("<h2 id=cookie-recipes>Cookies</h2><p>cut off <a href=", "Cookies\n\ncut off"),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<nav>only a menu</nav><script>never closed", ""),
    ],
    ids=range(9),
)
def test_parses_markup_like_a_browser(page, text):
    assert expected_articles(page) == [text]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            '<pre>x = 1 <span class="token comment"># why</span><button>Copy</button></pre>',
            "x = 1 # why",
        ),
        (
            '<p><code><i class="comment">// so</i></code> ends<i class="comment">a reader</i>',
            "// so ends",
        ),
        (
            '<p><code>never closed</p><div class="comments">a reader</div>',
            "never closed",
        ),
        (
            '<h2 class="section-header">One</h2><h2 class="widget-header">Tags</h2><p>text',
            "One\n\ntext",
        ),
        (
            '<h2><a class="header" href="#a">One</a></h2><h2><span id="Social_life">Two</span></h2>',
            "One\n\nTwo",
        ),
        (
            '<article><div class="header">Site</div><table><tr class="header"><th>Year<tr><td>1999',
            "Year\n\n1999",
        ),
    ],
    ids=range(6),
)
def test_keeps_code_headings_and_tables_with_boilerplate_like_attributes(page, text):
    assert expected_articles(page) == [text]


def test_aligns_hosts_separately_and_splits_large_hosts_into_cohorts(spark):
    pages = [
        (f"https://{name}.example.org/{n}", *page)
        for name in LAYOUTS
        for n, page in enumerate(make_site(name, 9))
    ]
    pages += [
        (f"http://user@HOT.example.org:80/{n}", *page)
        for n, page in enumerate(make_site("unnamed", 200, seed=1))
    ]
    long_paragraphs = ["word " * 500 + str(n) for n in range(1200)]
    pages += [
        (
            "https://long.example.org",
            "<p>".join(long_paragraphs),
            "\n\n".join(long_paragraphs),
        )
    ]
    pages += [
        (None, "<p>no url", "no url"),
        ("not a url", None, ""),
        ("https://tables.example.org/", "", ""),
    ]
    rows = [
        *((page_id, *page) for page_id, page in enumerate(pages)),
        (0, *pages[0]),
        (None, *pages[1]),
    ]
    result_df = extract_main_text(
        table(spark, [row[:3] for row in rows], PAGES_SCHEMA), cohort_pages=30
    )
    assert collect_tuples(result_df) == sort_by_repr(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    assert collect_tuples(extract_main_text(table(spark, [], PAGES_SCHEMA))) == []


def test_removes_boilerplate_from_rare_layouts_on_a_large_host(spark):
    pages = (
        make_site("semantic", 1500)
        + make_site("unnamed", 12, seed=1)
        + make_site("opaque", 12, seed=2)
    )
    rows = [
        (n, f"https://hot.example.org/{n}", page) for n, (page, _) in enumerate(pages)
    ]
    actual = dict(
        collect_tuples(
            extract_main_text(table(spark, rows, PAGES_SCHEMA)), "page_id", "text"
        )
    )
    assert sum(actual[n] != article for n, (_, article) in enumerate(pages)) == 0


def test_distributed_extraction_matches_in_memory_reference(spark):
    rng, rows, expected = random.Random(3), [], {}
    fragments = "<div> </div> <article> </article> <h1> <p> <p>notice <p>one<p>one <li><a>link</a>".split()
    for host in range(40):
        template = "".join(rng.choices(fragments, k=6))
        named_divs = [f"<div id={name}>{name}" for name in prose(rng, 9)]
        pages = [
            f"<title>{n}</title>{template}"
            + "".join(rng.choices(fragments + named_divs, k=8))
            for n in range(3 * host + 1)
        ]
        expected |= enumerate(expected_articles(*pages), len(rows))
        rows += [
            (n, f"https://{host}.example.org/", page)
            for n, page in enumerate(pages, len(rows))
        ]
    assert (
        dict(
            collect_tuples(
                extract_main_text(table(spark, rows, PAGES_SCHEMA)), "page_id", "text"
            )
        )
        == expected
    )


def test_near_duplicate_detection_uses_full_text(spark):
    rng = random.Random(4)
    opening = "From our own correspondent in the capital: "
    articles = [" ".join(prose(rng, 20)) for _ in range(6)]
    shared_text = " ".join(prose(rng, 300))
    words = prose(rng, 60)
    edited_texts = [
        " ".join([*words[: 9 * n], "edited", *words[9 * n + 1 :]]) for n in range(6)
    ]
    sites = {
        "notice": [
            (f"<div class=a>{shared_text}</div><div class=b>{text}</div>", text)
            for text in articles
        ],
        "opening": [
            (f"<p>{opening}{text}<p>Please tell your friends.", opening + text)
            for text in articles
        ],
        "forms": [
            (
                f"<title>{form}</title><p>{shared_text}<p>{form}",
                f"{shared_text}\n\n{form}",
            )
            for form in "wpa"
        ],
        "copies": [
            (f"<p>{articles[0]}<p>{text}", f"{articles[0]}\n\n{text}")
            for text in edited_texts
        ],
    }
    rows, expected = [], {}
    for name, pages in sites.items():
        html_pages, texts = [f"<title>Site</title>{page}" for page, _ in pages], [
            text for _, text in pages
        ]
        assert expected_articles(*html_pages) == texts
        expected |= enumerate(texts, len(rows))
        rows += [
            (n, f"https://{name}.example.org/", page)
            for n, page in enumerate(html_pages, len(rows))
        ]
    assert (
        dict(
            collect_tuples(
                extract_main_text(table(spark, rows, PAGES_SCHEMA)), "page_id", "text"
            )
        )
        == expected
    )


def test_query_extracts_article_elements_from_sample_data(spark, sample_folder):
    expected = []
    for page in table_rows(sample_folder, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_tuples(queries.page_main_text(spark, sample_folder)) == sort_by_repr(
        expected
    )
