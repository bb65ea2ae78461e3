"""Text rewriting and decoding edge cases."""

from pyspark.sql import functions as F

from forgeplan.functions.encoding import detect_and_decode
from forgeplan.functions.text import insert_after_marker, render_links_and_breaks, set_keys, strip_blocks
from forgeplan.operators import corpus


def one(spark, expr_fn, *values, schema="t string"):
    df = spark.createDataFrame([values], schema)
    return df.select(expr_fn().alias("r")).first().r


def test_render_links_and_breaks(spark):
    def f():
        return render_links_and_breaks(F.col("t"))

    assert one(spark, f, "a\r\nb\n") == "a\r<br>\nb<br>\n"
    assert one(spark, f, "") == ""
    assert one(spark, f, "see https://e.org/a). x") == 'see <a href="https://e.org/a).">https://e.org/a).</a> x<br>'
    assert one(spark, f, "x http://h/$1\\\tz\n") == 'x <a href="http://h/$1\\">http://h/$1\\</a>\tz<br>\n'
    assert one(spark, f, "HTTP://upper stays") == "HTTP://upper stays<br>"


def test_strip_blocks_example(spark):
    def f():
        return strip_blocks(F.col("t"), "a {", "}")

    assert one(spark, f, "x\na {\nq\n}\ny\n}\na {\nz") == "x\ny\n}\n"
    assert one(spark, f, "a {\n}") == ""
    assert one(spark, f, "ba {\nq\n}\n") == "ba {\nq\n}\n"


def test_css_patch(spark):
    df = spark.createDataFrame(
        [("p", "doc/s.css", "body, table, div, p, dl {\nh1.groupheader {\nx\n}\nkeep\na {\ny\n}\n")],
        "identifier string, rel_path string, text string",
    )
    assert corpus.patch_stylesheets(df).first().text == "table, p, dl {\nkeep\n"


def test_insert_after_marker(spark):
    m = '<div class="contents">'

    def f():
        return insert_after_marker(F.col("t"), F.col("frag"), m)

    schema = "t string, frag string"
    assert one(spark, f, f"a\n{m}\nb\n{m}\n", "F<br>\n", schema=schema) == f"a\n{m}\nF<br>\nb\n{m}\nF<br>\n"
    assert one(spark, f, "no marker\n", "F\n", schema=schema) == "no marker\n"
    assert one(spark, f, f"x{m}", "F\n", schema=schema) == f"x{m}\nF\n"
    assert one(spark, f, f"{m}\n", None, schema=schema) == f"{m}\n"


def test_set_keys_prefix_rule(spark):
    def f():
        return set_keys(F.col("t"), [("RECURSIVE", "YES"), ("PROJECT_NAME", F.lit("a b-1.0"))])

    text = "RECURSIVE = NO\n# RECURSIVE = NO\n RECURSIVE\nRECURSIVE_X = 1\nPROJECT_NAME = \"x\"\n"
    assert one(spark, f, text) == "RECURSIVE = YES\n# RECURSIVE = NO\n RECURSIVE\nRECURSIVE = YES\nPROJECT_NAME = a b-1.0\n"


def test_manifest_parsing(spark):
    df = spark.createDataFrame(
        [
            ("t1", "valadoc_env", "BASEDIR=src/lib\nBASEDIR=..\nBASEDIR=src\nPKGS=gtk+-3.0  gee-0.8\nPKGS=x\r\nPKGS=a.b\n"),
            ("t2", "valadoc_env", "PKGS=\nBASEDIR=.\n"),
        ],
        "identifier string, rel_path string, text string",
    )
    got = {r.identifier: (r.basedir, list(r.pkgs), r.pkg_args) for r in corpus.parse_manifests(df).collect()}
    assert got["t1"] == ("src", ["gtk+-3.0", "gee-0.8", "a.b"], "--pkg=gtk+-3.0 --pkg=gee-0.8 --pkg=a.b")
    assert got["t2"] == (".", [], "")


def test_vala_sources_and_visibility(spark):
    files = spark.createDataFrame(
        [("t", p) for p in ["src/a.vala", "src/.cache/b.vapi", "srcx/c.vala", "d.vala", "src/e.c", "src/f.VALA"]],
        "identifier string, rel_path string",
    )
    manifests = spark.createDataFrame([("t", "src")], "identifier string, basedir string")
    got = sorted(r.rel_path for r in corpus.vala_sources(files, manifests).collect())
    assert got == ["src/.cache/b.vapi", "src/a.vala"]
    vis = spark.createDataFrame([("t", p) for p in ["src/a.c", ".git/x", "src/.cache/y", "__init__.py"]], "identifier string, rel_path string")
    assert sorted(r.rel_path for r in corpus.visible_files(vis).collect()) == ["__init__.py", "src/a.c"]


def test_pick_readme(spark):
    df = spark.createDataFrame([("t", p) for p in ["readme.md", "README", "doc/README", "ReadMe.txt"]] + [("u", "doc/README")], "identifier string, rel_path string")
    assert [tuple(r) for r in corpus.pick_readme(df).collect()] == [("t", "README")]


def test_detect_and_decode_rules():
    assert detect_and_decode(bytes([0xCF, 0xF0, 0xE8])) == ("windows-1251", "При")
    assert detect_and_decode(b"") == ("utf-8", "")
    assert detect_and_decode(b"\xef\xbb\xbfhi\r\n") == ("utf-8-bom", "hi\r\n")
    assert detect_and_decode("hé".encode("utf-16-le"), ()) is not None
    assert detect_and_decode(b"\xff\xfe" + "hé".encode("utf-16-le")) == ("utf-16le", "hé")
    assert detect_and_decode(b"\xfe\xff" + "hé".encode("utf-16-be")) == ("utf-16be", "hé")
    assert detect_and_decode(b"\x98\xff") == (None, None)


def test_transcode_in_spark(spark):
    rows = [
        ("t", "a.txt", b"plain\n"),
        ("t", "b.txt", bytes([0xCF, 0xF0, 0xE8])),
        ("t", "c.txt", b"\xef\xbb\xbfbom"),
        ("t", "d.bin", b"\x98"),
        ("t", ".hidden/e", b"x"),
        ("t", "f.txt", b""),
    ]
    df = spark.createDataFrame([(i, "1.0", p, len(c), c) for i, p, c in rows], "identifier string, tag string, rel_path string, size bigint, content binary")
    got = {r.rel_path: (r.encoding, r.text) for r in corpus.transcode(df).collect()}
    assert got == {
        "a.txt": ("utf-8", "plain\n"),
        "b.txt": ("windows-1251", "При"),
        "c.txt": ("utf-8-bom", "bom"),
        "d.bin": (None, None),
        "f.txt": ("utf-8", ""),
    }


def test_latex_patches(spark):
    rows = [
        ("t", "latex/Makefile", "all:\n\tpdflatex refman\n\tmakeindex; pdflatex_x pdflatex\n"),
        ("t", "latex/refman.tex", "\\usepackage{babel}\\usepackage{babel}\n\\usepackage{babelx}\n"),
        ("t", "doc/other.tex", "\\usepackage{babel}\n"),
    ]
    df = spark.createDataFrame(rows, "identifier string, rel_path string, text string")
    got = {r.rel_path: r.text for r in corpus.patch_latex(df).collect()}
    assert got == {
        "latex/Makefile": "all:\n\tpdflatex -interaction batchmode refman\n\tmakeindex; pdflatex_x pdflatex -interaction batchmode\n",
        "latex/refman.tex": "\\usepackage[russian]{babel}\\usepackage{babel}\n\\usepackage{babelx}\n",
    }
