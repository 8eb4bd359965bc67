import math
import os

from pyspark.sql import Row

from tests.conftest import assert_same_rows, duck, rows_of
from weft.operators import cooccurrence as co
from weft.plans import ngrams
from weft.sources.lines import scan_ngram_lines


def test_ngram_scan_matches_sql(spark, medium):
    assert_same_rows(rows_of(ngrams.ngram_scan(spark, medium)), duck(ngrams.NGRAM_SCAN_SQL, medium))


def test_ngram_scan_quarantine_keeps_every_line(spark, odd):
    from weft.session import read_table

    lines = read_table(spark, odd, "ngram_lines")
    scan = scan_ngram_lines(lines)
    assert scan.valid.count() + scan.quarantine.count() == lines.count()
    assert scan.quarantine.where("reason is null").count() == 0


def test_word_frequencies_matches_sql(spark, medium):
    assert_same_rows(rows_of(ngrams.word_frequencies(spark, medium)), duck(ngrams.WORD_FREQUENCIES_SQL, medium))


def test_neighbor_counts_matches_sql(spark, medium):
    assert_same_rows(rows_of(ngrams.neighbor_counts(spark, medium)), duck(ngrams.NEIGHBOR_COUNTS_SQL, medium))


def test_vocabulary_basis_matches_sql(spark, medium):
    assert_same_rows(rows_of(ngrams.vocabulary_basis(spark, medium)), duck(ngrams.VOCABULARY_BASIS_SQL, medium))


def test_basis_stripes_matches_sql(spark, medium):
    got = [(r.term, tuple(r.neighbors)) for r in ngrams.basis_stripes(spark, medium).collect()]
    exp = [(t, tuple(n)) for t, n in duck(ngrams.BASIS_STRIPES_SQL, medium)]
    assert_same_rows(got, exp)


def test_term_similarity_matches_sql(spark, medium):
    assert_same_rows(rows_of(ngrams.term_similarity(spark, medium)), duck(ngrams.TERM_SIMILARITY_RANKED_SQL, medium))




def test_toy_word_counts_and_stripes(spark):
    # the classic "best of times / worst of times" toy corpus
    toy = """It was the best of	1	1	1
age of wisdom it was	1	1	1
best of times it was	1	1	1
it was the age of	2	1	1
it was the worst of	1	1	1
of times it was the	2	1	1
of wisdom it was the	1	1	1
the age of wisdom it	1	1	1
the best of times it	1	1	1
the worst of times it	1	1	1
times it was the age	1	1	1
times it was the worst	1	1	1
was the age of wisdom	1	1	1
was the best of times	1	1	1
was the age of foolishness	1	1	1
was the worst of times	1	1	1
wisdom it was the age	1	1	1
worst of times it was	1	1	1"""
    lines = [("toy", line) for line in toy.split("\n")]
    ngram = scan_ngram_lines(spark.createDataFrame(lines, "source_file string, line string")).valid
    freq = {r.word: r.total for r in co.word_frequencies(ngram).collect()}
    assert freq == {
        "was": 17, "of": 17, "the": 17, "it": 16, "times": 10, "age": 8,
        "worst": 5, "wisdom": 5, "best": 4, "foolishness": 1,
    }
    nb = {r.word: r.neighbors for r in co.neighbor_counts(ngram).collect()}
    assert nb == {
        "was": 9, "of": 9, "the": 9, "it": 8, "times": 7, "age": 7,
        "worst": 5, "wisdom": 5, "best": 5, "foolishness": 4,
    }
    stop = spark.createDataFrame([Row(word=w) for w in ["it", "the", "was", "of"]])
    vocab = co.vocabulary_basis(ngram, stop, 10, 10)
    stripes = {r.term: r.neighbors for r in co.basis_stripes(ngram, vocab).collect()}
    assert stripes == {
        "times": ["age", "best", "worst"],
        "age": ["foolishness", "times", "wisdom"],
        "worst": ["times"],
        "wisdom": ["age"],
        "best": ["times"],
        "foolishness": ["age"],
    }
    sims = {(r.term_a, r.term_b): (r.cosine, r.jaccard, r.overlap, r.dice) for r in co.term_similarity(spark.createDataFrame(list(stripes.items()), "term string, neighbors array<string>")).collect()}
    assert sims[("best", "worst")] == (1.0, 1.0, 1.0, 1.0)
    assert sims[("foolishness", "wisdom")] == (1.0, 1.0, 1.0, 1.0)
    c, j, o, d = sims[("age", "best")]
    assert round(c, 4) == 0.5774 and round(j, 4) == 0.3333 and o == 1.0 and d == 0.5
    assert len(sims) == 6


def test_synonym_detection_job_matches_sql_and_reuses_vocabulary(spark, medium, tmp_path):
    from weft.plans.synonyms import run_synonym_detection
    from weft.session import read_table

    out = str(tmp_path / "job")
    lines = read_table(spark, medium, "ngram_lines")
    stop = read_table(spark, medium, "stop_words")
    first = run_synonym_detection(spark, lines, stop, out, 1000, 100)
    got = rows_of(first)
    sql = ngrams.stripes_sql(1000, 100) + ngrams.TERM_SIMILARITY_SQL[len(ngrams.stripes_sql()):] + (
        "SELECT term_a, term_b, size_a, size_b, shared, cosine, jaccard, overlap, dice FROM scored"
    )
    assert_same_rows(got, duck(sql, medium))
    for r in got:
        assert r[6] <= r[8] + 1e-12 <= r[5] + 2e-12 <= r[7] + 3e-12
    report = spark.read.parquet(out + "/report")
    assert report.where("which = 'top'").count() == min(20, len(got))
    saved = sorted(os.listdir(out + "/vocabulary"))
    assert_same_rows(rows_of(run_synonym_detection(spark, lines, stop, out, 1000, 100)), got)
    assert_same_rows(rows_of(first), got)  # still readable
    assert sorted(os.listdir(out + "/vocabulary")) == saved
    # other lines or parameters give the result of a fresh run
    for changed, sizes in ((lines, (50, 5)), (lines.where("crc32(line) % 2 = 0"), (50, 5))):
        again = rows_of(run_synonym_detection(spark, changed, stop, out, *sizes))
        fresh = rows_of(run_synonym_detection(spark, changed, stop, str(tmp_path / f"fresh{changed.count()}"), *sizes))
        assert_same_rows(again, fresh)


def test_sample_counts_size_and_membership(spark, medium):
    import math

    sample = {r.word: r.neighbors for r in ngrams.sample_counts(spark, medium).collect()}
    population = {w: n for w, n, _ in duck(ngrams.NEIGHBOR_COUNTS_SQL, medium)}
    n = len(population)
    assert abs(len(sample) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    assert all(population[w] == c for w, c in sample.items())
    assert sample == {r.word: r.neighbors for r in ngrams.sample_counts(spark, medium).collect()}


def test_count_histogram_matches_sql(spark, medium):
    assert_same_rows(rows_of(ngrams.count_histogram(spark, medium)), duck(ngrams.COUNT_HISTOGRAM_SQL, medium))


def test_ranking_overlap_against_full_rankings(spark, medium):
    nb = {w: r for w, _, r in duck(ngrams.NEIGHBOR_COUNTS_SQL, medium)}
    fr = {w: r for w, _, r in duck(ngrams.WORD_FREQUENCIES_SQL, medium)}
    v = len(nb)
    top_l = {w for w, r in nb.items() if r <= 1000}
    top_r = {w for w, r in fr.items() if r <= 1000}
    bot_l = {w for w, r in nb.items() if r > v - 1000}
    bot_r = {w for w, r in fr.items() if r > v - 1000}
    got = {r.which: (r.left_size, r.matches, r.percent) for r in ngrams.ranking_overlap(spark, medium).collect()}
    assert got["top"][:2] == (len(top_l), len(top_l & top_r))
    assert got["bottom"][:2] == (len(bot_l), len(bot_l & bot_r))


def test_roundtrips(spark, medium):
    vocab = rows_of(ngrams.vocabulary_roundtrip(spark, medium))
    assert_same_rows(vocab, duck(ngrams.VOCABULARY_BASIS_SQL, medium))
    back = [(r.term, tuple(r.neighbors)) for r in ngrams.stripe_roundtrip(spark, medium).collect()]
    exp = [(t, tuple(n)) for t, n in duck(ngrams.BASIS_STRIPES_SQL, medium)]
    assert_same_rows(back, exp)


def test_stripe_text_reads_both_quote_styles(spark):
    from weft.sources.storage import parse_stripe_lines

    lines = spark.createDataFrame([("('zones', {'remotest', \"o'er\", 'adhesion'})",), ("(\"can't\", {'a'})",)], "value string")
    got = {r.term: r.neighbors for r in parse_stripe_lines(lines).collect()}
    assert got == {"zones": ["adhesion", "o'er", "remotest"], "can't": ["a"]}


def test_approximations_within_bounds(spark, medium):
    exact_freq = {w: t for w, t, _ in duck(ngrams.WORD_FREQUENCIES_SQL, medium)}
    total = sum(exact_freq.values())
    est = {r.word: r.estimate for r in ngrams.approx_word_frequencies(spark, medium).collect()}
    for w, t in exact_freq.items():
        if t >= total / 10000:
            assert abs(est[w] - t) <= 0.05 * t
    exact_nb = {w: n for w, n, _ in duck(ngrams.NEIGHBOR_COUNTS_SQL, medium)}
    approx_nb = {r.word: r.estimate for r in ngrams.approx_neighbor_counts(spark, medium).collect()}
    assert approx_nb.keys() == exact_nb.keys()
    for w, n in exact_nb.items():
        assert abs(approx_nb[w] - n) <= 0.1 * n
    exact_pairs = {(a, b): j for a, b, _, _, j, _, _, _ in duck(ngrams.TERM_SIMILARITY_RANKED_SQL, medium)}
    found = {(r.term_a, r.term_b): r.jaccard_estimate for r in ngrams.approx_term_similarity(spark, medium).collect()}
    for pair, j in exact_pairs.items():
        if j >= 0.5:
            assert pair in found
    for pair, j in found.items():
        assert exact_pairs[pair] >= 0.3 and abs(exact_pairs[pair] - j) <= 0.1


def test_top_bottom_k_matches_sql(spark, medium):
    assert_same_rows(rows_of(ngrams.top_bottom_k(spark, medium)), duck(ngrams.TOP_BOTTOM_K_SQL, medium))


def test_counts_with_a_carriage_return_are_rejected(spark):
    rows = [("f", "a b\t5\t1\t1"), ("f", "a b\t5\t1\t1\r"), ("f", "a b\t5\r\t1\t1"), ("f", "\t5\t1\t1"), ("f", "a")]
    scan = scan_ngram_lines(spark.createDataFrame(rows, "source_file string, line string"))
    assert [r.ngram for r in scan.valid.collect()] == ["a b"]
    assert sorted(r.reason for r in scan.quarantine.collect()) == ["fields", "ngram", "number", "number"]


def test_word_neighbor_similarity_by_hand(spark, medium):
    vocab = {w: b for w, _, _, b in duck(ngrams.VOCABULARY_BASIS_SQL, medium)}
    vectors = {}
    for text, count in duck(ngrams.VALID_NGRAMS_SQL + "SELECT ngram, count FROM valid", medium):
        words = set(text.lower().split())
        for term in words & vocab.keys():
            for other in words - {term}:
                if vocab.get(other):
                    own = vectors.setdefault(term, {})
                    own[other] = own.get(other, 0) + count
    expected = {}
    for a in vectors:
        for b in vectors:
            dot = sum(n * vectors[b].get(w, 0) for w, n in vectors[a].items()) if a < b else 0
            if dot:
                expected[a, b] = dot / math.sqrt(sum(n * n for n in vectors[a].values()) * sum(n * n for n in vectors[b].values()))
    found = {(r.term_a, r.term_b): r.cosine for r in ngrams.word_neighbor_similarity(spark, medium).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[p] - expected[p]) < 1e-9 for p in found)
