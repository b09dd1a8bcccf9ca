"""Finding job cards again after a board renamed the classes of its pages."""

import datetime as dt
from jobtide.operators.redesign import extract_redesigned_cards

SCHEMA = "crawl_id bigint, source string, query_day date, page_no int, fetched_at timestamp, html string"
NAMES = {
    "job-list-search-result": "k1", "job-item-search-result": "k2", "title-salary": "k3", "title": "k4",
    "company-name": "k5", "company": "k6", "address": "k7", "exp": "exp",
}
CITIES = ["Hà Nội", "Đà Nẵng", "Hồ Chí Minh"]


def _page(first: int, names: dict[str, str]) -> str:
    """A listing page made up for the test; every third card is promoted and lacks its employer."""
    n = {old: names.get(old, old) for old in NAMES}
    cards = []
    for i in range(first, first + 12):
        promoted = i % 3 == 0
        employer = "" if promoted else f'<a class="{n["company"]}"><span class="{n["company-name"]}">Công ty {i}</span></a>'
        cards.append(
            f'<div class="{n["job-item-search-result"]}{" promoted" if promoted else ""}">'
            f'<h3 class="{n["title"]}"><a><span>Kỹ sư {i}</span></a></h3>{employer}'
            f'<label class="{n["title-salary"]}">{i} triệu</label>'
            f'<label class="{n["address"]}"><span>{CITIES[i % 3]}</span></label>'
            f'<label class="{n["exp"]}"><span>{i % 5} năm</span></label></div>'
        )
    return f'<body><div class="menu"><div class="tip">triệu</div></div><div class="{n["job-list-search-result"]}">{"".join(cards)}</div></body>'


def _pages(spark, htmls, source="topcv"):
    day = dt.datetime(2024, 9, 1)
    return spark.createDataFrame([(1, source, day.date(), i + 1, day, html) for i, html in enumerate(htmls)], SCHEMA)


def test_nothing_to_learn_from(spark):
    after = _pages(spark, [_page(0, NAMES)])
    assert extract_redesigned_cards(after.limit(0), after).count() == 0
    assert extract_redesigned_cards(_pages(spark, [_page(0, {})]), after.limit(0)).count() == 0
    assert extract_redesigned_cards(_pages(spark, ["<p class=a>x</p>"], None), after).count() == 0
