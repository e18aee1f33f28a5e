"""Which parts of a page belong to its article. All pages are made up for the tests."""

from seaframe.llm import decontamination, pages


def test_names_that_say_something_else_stay_in_the_article():
    kept = ("related-work", "search-results", "social-history", "alert-levels")
    dropped = ("related-posts", "ad", "share-buttons", "comments", "newsletter box")
    sections = "".join(f'<div class="{name}"><p>{name} text</p></div>' for name in kept + dropped)
    assert pages.main_text(f"<article><p>Start</p>{sections}</article><div class=search-results>x</div>") == "\n".join(
        ["Start", *(f"{name} text" for name in kept)])


def test_formulas_are_text():
    page = "<article><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> be.</p></article>"
    assert pages.main_text(page) == "Let x=2 be."


def test_template_texts_go_but_shared_headings_stay(spark):
    page = ("<article><p>Please subscribe</p><h2>Summary</h2><p>Words {0} of the page</p><h2>Details</h2><p>More {0}</p>"
            "<h2>Read on</h2><p>All our news</p></article>")
    rows = [(i, "http://a.net/x", page.format(i)) for i in range(6)]
    df = spark.createDataFrame(rows, "id long, url string, html string")
    found = {r["id"]: r["text"] for r in pages.extract_text(df, ["id"], "url", "html").collect()}
    assert found == {i: f"Summary\nWords {i} of the page\nDetails\nMore {i}" for i in range(6)}
    assert pages.extract_text(df.limit(0), ["id"], "url", "html").collect() == []


def test_finds_do_not_depend_on_the_items_blocks(spark, monkeypatch):
    items = [(i, f"all items begin with these seven words but end {i} like {i * 7} this {i * 3} one") for i in range(30)]
    texts = [(i, f"x {t.replace('like', 'as')} y") for i, t in items] + [(100, None), (101, items[3][1])]
    find = lambda: sorted(map(tuple, decontamination.find_passages(
        spark.createDataFrame(texts, "id long, text string"), "id", "text",
        spark.createDataFrame(items, "item long, text string"), "item", "text").collect()))
    whole = find()
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 7)
    assert find() == whole and (101, 3) in {r[:2] for r in whole}
