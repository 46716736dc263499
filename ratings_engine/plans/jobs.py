"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads ``books``, ``users``, ``ratings``, ``lookup_requests`` and
``catalogue_feed`` from ``<data_dir>/<name>.parquet`` with declared schemas,
composes operators into one lazy plan and returns the result DataFrame.  Jobs
that produce a table other jobs reuse (typed tables, the neighbour table, the
merged catalogue, recommendations) write it as a snapshot under the shared
work folder and return a DataFrame over the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_engine.operators import (
    approx,
    approx_neighbours,
    clusters,
    cohorts,
    completions,
    factors,
    fair_scores,
    leaderboards,
    matrix,
    merges,
    prepare,
    quality,
    readers,
    recommend,
    refresh,
    similarity,
    suggest,
    title_sets,
)
from ratings_engine.sources import feed, sinks, store, tables

DEFAULT_TITLE = "Feral Lanterns"
DEFAULT_SEED = 7
MIN_RATINGS = matrix.DEFAULT_MIN_RATINGS
K = similarity.DEFAULT_K
REQUEST_INPUTS = ("ratings", "books", "lookup_requests")


def _inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [tables.read_table(spark, data_dir, n) for n in names]


def _table_dir(spark: SparkSession, data_dir: str, name: str, *sources: str) -> str:
    """Folder of a derived table: per input folder and per version of the tables it is built from.

    Those are ratings and books unless others are named.  New files in other
    tables, such as requests, leave the stored table in use.
    """
    inputs = [tables.table_path(data_dir, t) for t in sources or ("ratings", "books")]
    return f"{store.dataset_root(spark, data_dir)}/inputs-{store.input_fingerprint(spark, inputs)}/{name}"


# ---------------------------------------------------------------- loading and parsing


def typed_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalogue listings with a parsed year and an ISBN check, stored as a table."""
    (books,) = _inputs(spark, data_dir, "books")
    return store.store_and_reload(spark, tables.typed_books(books), _table_dir(spark, data_dir, "typed_books", "books"))


def typed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers with NaN ages read as missing, stored as a table."""
    (users,) = _inputs(spark, data_dir, "users")
    return store.store_and_reload(spark, tables.typed_users(users), _table_dir(spark, data_dir, "typed_users", "users"))


def typed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid rating events with an INT rating; invalid values go to a quarantine table."""
    (ratings,) = _inputs(spark, data_dir, "ratings")
    valid, quarantine = tables.typed_ratings(ratings)
    store.write_snapshot(quarantine, _table_dir(spark, data_dir, "ratings_quarantine", "ratings"))
    return store.store_and_reload(spark, valid, _table_dir(spark, data_dir, "typed_ratings", "ratings"))


def catalogue_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid delivery lines as typed listings; broken lines are stored in a quarantine table."""
    (lines,) = _inputs(spark, data_dir, "catalogue_feed")
    parsed, quarantine = feed.split_feed(lines)
    store.write_snapshot(quarantine, _table_dir(spark, data_dir, "feed_quarantine", "catalogue_feed"))
    return store.store_and_reload(spark, parsed, _table_dir(spark, data_dir, "feed_parsed", "catalogue_feed"))


def catalogue_feed_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploratory load of the delivery lines with field types inferred from the data."""
    (lines,) = _inputs(spark, data_dir, "catalogue_feed")
    return feed.inferred_feed(lines)


def catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with every delivery merged in: one current listing per ISBN, stored by ISBN."""
    books, lines = _inputs(spark, data_dir, "books", "catalogue_feed")
    parsed, _ = feed.split_feed(lines)
    merged = merges.merge_catalogue(merges.initial_catalogue(books), parsed)
    stored = store.store_and_reload(spark, merged, _table_dir(spark, data_dir, "catalogue", "books", "catalogue_feed"))
    return stored.select(*merges.CATALOGUE_COLUMNS)


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per (reader, edition), kept as a keyed table into which each run merges the new files.

    The names of the merged files are stored beside the table, so a rerun on the same
    files changes nothing.  If one of them was changed or removed, the table is built anew.
    """
    (ratings,) = _inputs(spark, data_dir, "ratings")
    folder = f"{store.dataset_root(spark, data_dir)}/latest_ratings"
    file = F.col("_metadata.file_path")
    files = ratings.select(file, "_metadata.file_size", "_metadata.file_modification_time").distinct()
    current, fresh = None, ratings
    stored = store.latest_snapshot(spark, f"{folder}/rows")
    if stored is not None:
        merged = spark.read.parquet(f"{folder}/files/{stored.rsplit('/', 1)[1]}")
        if merged.join(files, files.columns, "left_anti").isEmpty():
            current = spark.read.parquet(stored)
            arrived = [r.file_path for r in files.join(merged, files.columns, "left_anti").collect()]
            if not arrived:
                return current
            fresh = ratings.where(file.isin(arrived))
    # The rows are written last: only a table whose list of files is complete is ever read.
    name = store.new_snapshot_name()
    store.write_snapshot(files, f"{folder}/files", name)
    return spark.read.parquet(store.write_snapshot(merges.merge_latest(current, fresh), f"{folder}/rows", name))


def merged_book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current explicit rating per reader and book, over all spellings and editions; stored as a table."""
    ratings, books = _inputs(spark, data_dir, "ratings", "books")
    return _stored(spark, merges.merged_book_ratings(ratings, books), _table_dir(spark, data_dir, "merged_book_ratings"))


# ---------------------------------------------------------------- profiling and quality


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts, column types and missing values of books, users and ratings."""
    names = ["books", "users", "ratings"]
    return quality.data_quality_report(dict(zip(names, _inputs(spark, data_dir, *names))))


def repeated_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows and repeated keys of every input table."""
    names = ["books", "users", "ratings", "lookup_requests", "catalogue_feed"]
    return quality.repeated_rows_report(dict(zip(names, _inputs(spark, data_dir, *names))))


def isbn_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ISBN string seen, validated, canonicalised and counted in the ratings."""
    books, ratings = _inputs(spark, data_dir, "books", "ratings")
    return quality.isbn_check(books, ratings)


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows of unknown editions and of unknown readers."""
    ratings, books, users = _inputs(spark, data_dir, "ratings", "books", "users")
    return quality.orphan_ratings(ratings, books, users)


def title_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles that merge several editions."""
    (books,) = _inputs(spark, data_dir, "books")
    return quality.title_editions(books)


def title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles split into several items by case, white space or Unicode form."""
    (books,) = _inputs(spark, data_dir, "books")
    return quality.title_variants(books)


def reader_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-reader volume, explicit share, mean and active period."""
    ratings, users = _inputs(spark, data_dir, "ratings", "users")
    return quality.reader_activity(ratings, users)


def rating_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each rating value occurs."""
    (ratings,) = _inputs(spark, data_dir, "ratings")
    return quality.rating_value_histogram(ratings)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first catalogue rows in ISBN order."""
    (books,) = _inputs(spark, data_dir, "books")
    return quality.preview_rows(books, n)


# ---------------------------------------------------------------- filters and joins


def valid_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers aged 10 to 100 inclusive."""
    (users,) = _inputs(spark, data_dir, "users")
    return prepare.valid_ages(users)


def explicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit rating rows only."""
    (ratings,) = _inputs(spark, data_dir, "ratings")
    return prepare.explicit_ratings(ratings)


def titled_explicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit ratings labelled with their non-NULL title."""
    ratings, books = _inputs(spark, data_dir, "ratings", "books")
    return prepare.titled_explicit_ratings(ratings, books)


def join_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating of a listed edition with its title."""
    ratings, books = _inputs(spark, data_dir, "ratings", "books")
    return prepare.join_books(ratings, books).select("user_id", "isbn", "title", "rating", "rated_at")


def join_users_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating by a known reader of a listed edition, with age and title."""
    ratings, users, books = _inputs(spark, data_dir, "ratings", "users", "books")
    return prepare.join_users_books(ratings, users, books).select("user_id", "isbn", "title", "rating", "age")


def ratings_for_title(spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE) -> DataFrame:
    """All ratings of one exact title by known readers, with the reader's age."""
    ratings, users, books = _inputs(spark, data_dir, "ratings", "users", "books")
    listings = prepare.filter_title(books.select("isbn", "title"), title)
    return prepare.join_users_books(ratings, users, listings).select("user_id", "isbn", "title", "rating", "age")


def editions_of_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """All listings of the titles that requests ask for."""
    requests, books = _inputs(spark, data_dir, "lookup_requests", "books")
    return recommend.editions_of(requests, books)


# ---------------------------------------------------------------- cohorts and leaderboards


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reader with a five-year age band."""
    (users,) = _inputs(spark, data_dir, "users")
    return cohorts.age_bands(users)


def age_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reader with a reading cohort."""
    (users,) = _inputs(spark, data_dir, "users")
    return cohorts.age_cohorts(users)


def reader_age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers with a valid age per five-year band."""
    (users,) = _inputs(spark, data_dir, "users")
    return cohorts.reader_age_distribution(users)


def age_band_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit rating volume and mean per age band."""
    ratings, users = _inputs(spark, data_dir, "ratings", "users")
    return cohorts.age_band_rating_stats(ratings, users)


def cohort_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per reader cohort and title."""
    ratings, users, books = _inputs(spark, data_dir, "ratings", "users", "books")
    return cohorts.cohort_title_counts(ratings, users, books)


def cohort_top_titles(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n most-rated titles of each cohort."""
    return cohorts.cohort_top_titles(cohort_title_counts(spark, data_dir), n)


def top_title_per_age_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-rated title of each cohort."""
    return cohorts.top_title_per_cohort(cohort_title_counts(spark, data_dir))


def average_rating_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per title, implicit zeros included, readers not joined."""
    ratings, books = _inputs(spark, data_dir, "ratings", "books")
    return leaderboards.average_rating_by_title(ratings, books)


def title_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of ratings per title over known readers."""
    ratings, users, books = _inputs(spark, data_dir, "ratings", "users", "books")
    return leaderboards.title_stats(ratings, users, books)


def top_average_titles(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The titles with the highest mean rating."""
    return leaderboards.top_average_titles(average_rating_by_title(spark, data_dir), n)


def best_rated_titles(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Titles by mean rating, then count."""
    return leaderboards.best_rated_titles(title_stats(spark, data_dir), n)


def most_rated_titles(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Titles by rating count, then mean."""
    return leaderboards.most_rated_titles(title_stats(spark, data_dir), n)


def title_rating_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: implicit zeros, explicit ratings, and the mean with and without the zeros."""
    ratings, books = _inputs(spark, data_dir, "ratings", "books")
    return leaderboards.title_rating_mix(ratings, books)


def rising_titles_by_month(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The titles of each month whose number of ratings grew most over the month before."""
    ratings, books = _inputs(spark, data_dir, "ratings", "books")
    monthly = _stored(spark, leaderboards.monthly_title_counts(ratings, books), _table_dir(spark, data_dir, "monthly_title_counts"))
    return leaderboards.rising_titles(monthly, n)


def adjusted_title_scores(spark: SparkSession, data_dir: str, shrink: float = fair_scores.SHRINK) -> DataFrame:
    """Every title's mean rating, corrected for generous and harsh readers and for few ratings."""
    ratings, books = _inputs(spark, data_dir, "ratings", "books")
    work_dir = _table_dir(spark, data_dir, "fair_scores")
    return fair_scores.adjusted_title_scores(fair_scores.whole_ratings(ratings, books), work_dir, shrink)


def single_title_stats(spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE) -> DataFrame:
    """Count and mean rating of one exact title."""
    ratings, users, books = _inputs(spark, data_dir, "ratings", "users", "books")
    return leaderboards.single_title_stats(ratings, users, books, title)


# ---------------------------------------------------------------- the rating matrix


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit rating rows per title."""
    ratings, books = _inputs(spark, data_dir, "ratings", "books")
    return matrix.rating_counts(ratings, books)


def attach_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titled explicit ratings with their title's count."""
    ratings, books = _inputs(spark, data_dir, "ratings", "books")
    rows = prepare.titled_explicit_ratings(ratings, books)
    return matrix.attach_rating_counts(rows, matrix.rating_counts(ratings, books))


def popular_ratings(spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Titled explicit ratings of popular titles."""
    ratings, books = _inputs(spark, data_dir, "ratings", "books")
    return matrix.popular_ratings(ratings, books, min_ratings)


def rating_matrix(spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """The sparse title-by-reader matrix of popular titles."""
    ratings, books = _inputs(spark, data_dir, "ratings", "books")
    return matrix.rating_matrix(ratings, books, min_ratings)


def matrix_shape(spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Titles, readers and cells of the popular-title matrix."""
    return matrix.matrix_shape(rating_matrix(spark, data_dir, min_ratings))


def rating_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of explicit rating counts per title, exact quartiles."""
    return matrix.count_summary(rating_counts(spark, data_dir))


def approx_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of explicit rating counts per title with sketch-based quartiles."""
    return matrix.count_summary(rating_counts(spark, data_dir), approx=True)


def popularity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix size for a range of popularity thresholds."""
    ratings, books = _inputs(spark, data_dir, "ratings", "books")
    return matrix.threshold_sweep(matrix.cell_sums(ratings, books))


def attribute_matrix(spark: SparkSession, data_dir: str, feature: str = "isbn") -> DataFrame:
    """Matrix of mean publication year, by title and ISBN or another column of the catalogue."""
    (books,) = _inputs(spark, data_dir, "books")
    return matrix.attribute_matrix(books, feature)


# ---------------------------------------------------------------- similarity


def _stored(spark: SparkSession, df: DataFrame, table_dir: str) -> DataFrame:
    """The stored rows of a derived table when its inputs are unchanged, else store ``df`` first."""
    existing = store.read_latest(spark, table_dir, schema=df.schema)
    return existing if existing is not None else store.store_and_reload(spark, df, table_dir)


class Popular:
    """The popular-title matrix of one input folder, built once per job.

    With ``materialize`` the cell sums and the salted vectors are written as
    stored tables and read back, so the ratings are scanned and aggregated
    once even though counts, norms, degrees and both sides of the pair
    self-join all derive from them.  So are the popular titles and their norms,
    which are small enough to send to the cells.  Jobs over unchanged inputs share them.
    """

    def __init__(self, spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS, materialize: bool = False):
        ratings, books = _inputs(spark, data_dir, "ratings", "books")
        self.ratings, self.books = ratings, books
        cells = matrix.cell_sums(ratings, books)
        if materialize:
            cells = _stored(spark, cells, _table_dir(spark, data_dir, "matrix_cells"))
        # Jobs that store nothing mostly need the counts alone, which are cheaper without the cells.
        self.counts = matrix.counts_from_cells(cells) if materialize else matrix.rating_counts(ratings, books)
        self.popular = matrix.popular_titles(self.counts, min_ratings)
        if materialize:
            self.popular = _stored(spark, self.popular, _table_dir(spark, data_dir, f"popular_m{min_ratings}"))
        self.matrix = matrix.matrix_from_cells(cells, self.popular)
        norms = _stored(spark, similarity.item_norms(self.matrix), _table_dir(spark, data_dir, f"matrix_norms_m{min_ratings}")) if materialize else None
        vectors = similarity.item_vectors(self.matrix, norms=norms)
        if materialize:
            vectors = _stored(spark, similarity.salted_vectors(vectors), _table_dir(spark, data_dir, f"matrix_vectors_m{min_ratings}"))
        self.vectors = vectors


def item_vectors(spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Non-zero cells of the popular matrix with their title's norm."""
    return Popular(spark, data_dir, min_ratings).vectors


def cosine_distances(spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Exact distance of every ordered pair of popular titles sharing a reader."""
    return similarity.cosine_distances(Popular(spark, data_dir, min_ratings, materialize=True).vectors)


def build_neighbour_table(spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS, k: int = K) -> DataFrame:
    """Compute the neighbour table, store it as a new snapshot and return the stored rows."""
    p = Popular(spark, data_dir, min_ratings, materialize=True)
    table = similarity.nearest(p.popular, p.vectors, k)
    return store.store_and_reload(spark, table, _neighbour_dir(spark, data_dir, min_ratings, k))


def _neighbour_dir(spark: SparkSession, data_dir: str, min_ratings: int, k: int) -> str:
    return _table_dir(spark, data_dir, f"neighbours_m{min_ratings}_k{k}")


def neighbour_table(spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS, k: int = K) -> DataFrame:
    """The stored neighbour table of this input folder, built first if none is stored yet."""
    stored = store.read_latest(spark, _neighbour_dir(spark, data_dir, min_ratings, k))
    return stored if stored is not None else build_neighbour_table(spark, data_dir, min_ratings, k)


def title_neighbour_table(spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS, k: int = K) -> DataFrame:
    """The k nearest popular titles of every popular title, stored for request jobs."""
    return build_neighbour_table(spark, data_dir, min_ratings, k)


def nearest_titles_for_requests(spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS, k: int = K) -> DataFrame:
    """Neighbours of only the popular titles that requests ask for."""
    p = Popular(spark, data_dir, min_ratings, materialize=True)
    (requests,) = _inputs(spark, data_dir, "lookup_requests")
    asked = requests.select("title").distinct().join(p.popular.select("title"), "title", "left_semi")
    return similarity.nearest(p.popular, p.vectors, k, queries=asked)


def sample_popular_title(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """One popular title chosen by a seed."""
    return recommend.sample_title(Popular(spark, data_dir, min_ratings).popular, seed)


def random_title_recommendations(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, min_ratings: int = MIN_RATINGS, k: int = K
) -> DataFrame:
    """Neighbours of one seeded random popular title."""
    p = Popular(spark, data_dir, min_ratings, materialize=True)
    chosen = recommend.sample_title(p.popular, seed).select("title")
    found = similarity.nearest(p.popular, p.vectors, k, queries=chosen)
    return found.select(F.col("title").alias("seed_title"), "rank", "neighbour", "distance")


def title_details(spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """One representative rated edition per popular title."""
    p = Popular(spark, data_dir, min_ratings)
    return recommend.title_details(p.ratings, p.books, p.popular)


def match_requests(spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Each distinct request flagged as a hit on a popular title or a miss."""
    p = Popular(spark, data_dir, min_ratings)
    (requests,) = _inputs(spark, data_dir, "lookup_requests")
    return recommend.match_requests(requests, p.popular)


def _answers(spark: SparkSession, data_dir: str, min_ratings: int, k: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    ratings, books, requests = _inputs(spark, data_dir, "ratings", "books", "lookup_requests")
    popular = matrix.popular_titles(matrix.rating_counts(ratings, books), min_ratings)
    neighbours = neighbour_table(spark, data_dir, min_ratings, k)
    details = recommend.title_details(ratings, books, popular)
    answers = recommend.answer_requests(recommend.seed_requests(requests, popular), neighbours, details)
    stored = _stored(spark, answers, _table_dir(spark, data_dir, f"recommendations_m{min_ratings}_k{k}", *REQUEST_INPUTS))
    return stored, requests, popular


def answer_lookup_requests(spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS, k: int = K) -> DataFrame:
    """Answer every request from the stored neighbour table (built if missing); store the answers.

    The answers are stored once per version of the inputs, so a rerun after a
    stop returns the same stored table: every request answered once.
    """
    return _answers(spark, data_dir, min_ratings, k)[0]


def recommendation_records(spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS, k: int = K) -> DataFrame:
    """One response record per request, also written as JSON lines with NULL fields kept."""
    answers, requests, popular = _answers(spark, data_dir, min_ratings, k)
    records = recommend.recommendation_records(requests, answers, popular)
    path = f"{_table_dir(spark, data_dir, f'records_m{min_ratings}_k{k}', *REQUEST_INPUTS)}/{store.new_snapshot_name()}"
    sinks.write_records(records, path)
    return sinks.read_records(spark, path, records.schema)


def reader_recommendations(
    spark: SparkSession, data_dir: str, n: int = 5, min_ratings: int = MIN_RATINGS, k: int = K
) -> DataFrame:
    """Titles that each reader doesn't know yet, nearest to those they rated; stored as a table."""
    p = Popular(spark, data_dir, min_ratings, materialize=True)
    known = readers.known_titles(p.ratings, p.books, p.popular)
    found = readers.reader_recommendations(p.vectors, neighbour_table(spark, data_dir, min_ratings, k), known, n)
    return _stored(spark, found, _table_dir(spark, data_dir, f"reader_recommendations_m{min_ratings}_k{k}_n{n}"))


def recommendation_uptake(spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS, k: int = K) -> DataFrame:
    """How many of the titles shown to readers they knew before, and how many they rated later."""
    answers, requests, _ = _answers(spark, data_dir, min_ratings, k)
    ratings, books = _inputs(spark, data_dir, "ratings", "books")
    return readers.recommendation_uptake(requests, answers, ratings, books)


def title_suggestions(
    spark: SparkSession, data_dir: str, max_edits: int = suggest.MAX_EDITS, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """For requested texts that match no popular title, the one that was most likely meant."""
    p = Popular(spark, data_dir, min_ratings)
    (requests,) = _inputs(spark, data_dir, "lookup_requests")
    return suggest.title_suggestions(requests, p.popular, max_edits)


def title_completions(spark: SparkSession, data_dir: str, n: int = 10, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """The popular titles that any text typed into the search box can grow into, stored for look-ups by that text."""
    found = completions.title_completions(Popular(spark, data_dir, min_ratings).popular, n)
    # In ranges of the typed text, a look-up reads the one file that can hold it.
    ranges = found.repartitionByRange("typed").sortWithinPartitions("typed", "rank")
    return store.store_and_reload(spark, ranges, _table_dir(spark, data_dir, f"completions_m{min_ratings}_n{n}"))


def also_rated_titles(spark: SparkSession, data_dir: str, min_readers: int = title_sets.MIN_READERS) -> DataFrame:
    """Which titles readers of one or more given titles also rated, over all sets that many readers share."""
    ratings, books = _inputs(spark, data_dir, "ratings", "books")
    rated = prepare.titled_explicit_ratings(ratings, books).select("user_id", "title").distinct()
    rated = _stored(spark, rated, _table_dir(spark, data_dir, "rated_titles"))
    return title_sets.also_rated_titles(rated, _table_dir(spark, data_dir, f"title_sets_r{min_readers}"), min_readers)


def attribute_recommendations(spark: SparkSession, data_dir: str, k: int = K, feature: str = "isbn") -> DataFrame:
    """Listings of the titles nearest to each requested title by publication-year vectors.

    An ISBN belongs to one title as a rule, so by default all titles are equally far
    apart.  With ``feature="author"`` or ``"publisher"``, titles that share one are near.
    """
    requests, books = _inputs(spark, data_dir, "lookup_requests", "books")
    cells = _stored(spark, matrix.attribute_matrix(books, feature), _table_dir(spark, data_dir, f"attribute_cells_{feature}", "books"))
    titles = cells.select("title").distinct()
    asked = requests.select("title").distinct().join(titles, "title", "left_semi")
    vectors = similarity.item_vectors(cells, feature=feature)
    neighbours = similarity.nearest(titles, vectors, k, queries=asked, feature=feature)
    return recommend.attribute_recommendations(requests, books, neighbours)


def author_recommendations(spark: SparkSession, data_dir: str, k: int = K, feature: str = "author") -> DataFrame:
    """Listings of the titles nearest to each requested title by author, for titles that few readers have rated.

    Listings without an author say nothing about nearness: they form no vectors, but are shown.
    """
    requests, books = _inputs(spark, data_dir, "lookup_requests", "books")
    known = matrix.attribute_matrix(books.where(F.col(feature).isNotNull()), feature)
    cells = _stored(spark, known, _table_dir(spark, data_dir, f"known_attribute_cells_{feature}", "books"))
    titles = cells.select("title").distinct()
    asked = requests.select("title").distinct().join(titles, "title", "left_semi")
    neighbours = similarity.nearest(titles, similarity.item_vectors(cells, feature=feature), k, queries=asked, feature=feature)
    neighbours = neighbours.withColumn("distance", F.round("distance", similarity.ROUND_PLACES))
    # Listings that look alike are merged before each is shown to every request, not after.
    return recommend.attribute_recommendations(requests, books.select(*recommend.LISTING_FIELDS), neighbours)


def _keeper(spark: SparkSession, root: str):
    """Store each intermediate of one build or refresh under one snapshot name, return the stored rows."""
    name = store.new_snapshot_name()

    def keep(df: DataFrame, part: str) -> DataFrame:
        path = store.write_snapshot(df, f"{root}/{part}", name)
        return spark.read.schema(df.schema).parquet(path)

    return keep


def _stored_state(spark: SparkSession, root: str) -> refresh.NeighbourState | None:
    parts = {}
    for part in ("cells", "neighbours"):
        df = store.read_latest(spark, f"{root}/{part}")
        if df is None:
            return None
        parts[part] = df
    return refresh.NeighbourState(**parts)


def _state_root(spark: SparkSession, data_dir: str, min_ratings: int, k: int) -> str:
    return _table_dir(spark, data_dir, f"neighbour_state_m{min_ratings}_k{k}")


def _built_to_cut(
    spark: SparkSession, data_dir: str, min_ratings: int, k: int, cut_us: int | None
) -> tuple[refresh.NeighbourState, DataFrame]:
    """The state stored for rows up to the cut (built once per cut), and the rows after it."""
    ratings, books = _inputs(spark, data_dir, "ratings", "books")
    arrival = F.unix_micros("ingested_at")
    if cut_us is None:
        cut_us = ratings.agg(F.percentile_approx(arrival, 0.9, 10000)).first()[0]
    if cut_us is None:
        old_rows, new_rows = ratings.limit(0), ratings
    else:
        # A row without an arrival time was in no earlier build, so it counts as new.
        old_rows, new_rows = ratings.where(arrival <= F.lit(cut_us)), ratings.where(arrival.isNull() | (arrival > F.lit(cut_us)))
    built_root = f"{_state_root(spark, data_dir, min_ratings, k)}/built_to_{cut_us}"
    stored = _stored_state(spark, built_root)
    if stored is None:
        stored = refresh.build_state(old_rows, books, min_ratings, k, keep=_keeper(spark, built_root))
    return stored, new_rows


def _build_then_refresh(
    spark: SparkSession, data_dir: str, min_ratings: int, k: int, cut_us: int | None
) -> tuple[refresh.NeighbourState, refresh.NeighbourState]:
    """The state stored for rows up to the cut, and its refresh with the rest."""
    stored, new_rows = _built_to_cut(spark, data_dir, min_ratings, k, cut_us)
    (books,) = _inputs(spark, data_dir, "books")
    keep = _keeper(spark, f"{_state_root(spark, data_dir, min_ratings, k)}/refreshed")
    return stored, refresh.refresh_state(stored, new_rows, books, min_ratings, k, keep=keep)


def neighbour_table_refresh(
    spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS, k: int = K, cut_us: int | None = None
) -> DataFrame:
    """Build the neighbour table from rows ingested up to a cut time, then refresh it with the rest.

    The cut defaults to the 90th percentile of ``ingested_at``.  The refresh
    reads the stored state and only the new rows, and searches neighbours anew
    where changed titles can move them.  The result becomes the newest snapshot of the
    neighbour table that request jobs read, so they need no full build.
    """
    refreshed = _build_then_refresh(spark, data_dir, min_ratings, k, cut_us)[1].neighbours
    return store.store_and_reload(spark, refreshed, _neighbour_dir(spark, data_dir, min_ratings, k))


def title_neighbour_changes(
    spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS, k: int = K, cut_us: int | None = None
) -> DataFrame:
    """Titles whose neighbour list a refresh changed, so cached answers for them can be dropped."""
    stored, refreshed = _build_then_refresh(spark, data_dir, min_ratings, k, cut_us)
    return refresh.neighbour_changes(stored.neighbours, refreshed.neighbours)


def neighbour_hit_rate(
    spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS, k: int = K, cut_us: int | None = None
) -> DataFrame:
    """Held-out quality of the neighbour table built from rows up to a cut time.

    For every (reader, popular title) first rated explicitly after the cut,
    a hit is a title among the neighbours of a title the reader rated before
    it.  The baseline hit is a title among the k most-rated popular titles
    at the cut.  Returns one row of counts and rates.
    """
    ratings, books = _inputs(spark, data_dir, "ratings", "books")
    arrival = F.unix_micros("ingested_at")
    if cut_us is None:
        cut_us = ratings.agg(F.percentile_approx(arrival, 0.9, 10000)).first()[0]
    stored, _ = _built_to_cut(spark, data_dir, min_ratings, k, cut_us)
    old = prepare.titled_explicit_ratings(ratings.where(arrival <= F.lit(cut_us)), books).select("user_id", "title").distinct()
    popular = matrix.popular_titles(matrix.counts_from_cells(stored.cells), min_ratings)
    new = (
        prepare.titled_explicit_ratings(ratings.where(arrival > F.lit(cut_us)), books)
        .select("user_id", "title")
        .distinct()
        .join(popular.select("title"), "title", "left_semi")
        .join(old, ["user_id", "title"], "left_anti")
    )
    suggested = (
        old.join(stored.neighbours.select("title", "neighbour"), "title", "inner")
        .select("user_id", F.col("neighbour").alias("title"), F.lit(True).alias("_hit"))
        .distinct()
    )
    top = [r[0] for r in popular.orderBy(F.col("n_ratings").desc(), F.col("title")).limit(k).collect()]
    scored = new.join(suggested, ["user_id", "title"], "left").select(
        F.col("_hit").isNotNull().alias("hit"), F.col("title").isin(top).alias("baseline")
    )
    counts = scored.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count(F.when(F.col("hit"), F.lit(1))).alias("n_hits"),
        F.count(F.when(F.col("baseline"), F.lit(1))).alias("baseline_hits"),
    )
    return counts.select(
        "n_pairs",
        "n_hits",
        F.when(F.col("n_pairs") > 0, F.col("n_hits") / F.col("n_pairs")).alias("hit_rate"),
        "baseline_hits",
        F.when(F.col("n_pairs") > 0, F.col("baseline_hits") / F.col("n_pairs")).alias("baseline_rate"),
    )


def title_similarity_clusters(spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS, k: int = K) -> DataFrame:
    """Families of similar popular titles: connected components of the neighbour graph.

    Neighbour rows at a rounded distance below 1 are undirected edges.
    """
    store.work_root(spark)
    ratings, books = _inputs(spark, data_dir, "ratings", "books")
    popular = matrix.popular_titles(matrix.rating_counts(ratings, books), min_ratings)
    table = neighbour_table(spark, data_dir, min_ratings, k)
    edges = table.where(F.round("distance", similarity.ROUND_PLACES) < F.lit(1.0)).select(
        F.col("title").alias("u"), F.col("neighbour").alias("v")
    )
    return clusters.components(popular.select("title"), edges, work_dir=_table_dir(spark, data_dir, "work_cluster_edges"))


def approx_title_neighbours(spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS, k: int = K) -> DataFrame:
    """Likely nearest titles of every popular title, with exact distances, for less work than the full search."""
    return approx_neighbours.approx_nearest(Popular(spark, data_dir, min_ratings, materialize=True).vectors, k)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct readers per title from a HyperLogLog sketch per title."""
    ratings, books = _inputs(spark, data_dir, "ratings", "books")
    return approx.approx_distinct_raters(prepare.titled_explicit_ratings(ratings, books))


def approx_most_rated_titles(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The most-rated titles by explicit rows, estimated with mergeable bounded summaries."""
    ratings, books = _inputs(spark, data_dir, "ratings", "books")
    return approx.approx_top_titles(prepare.titled_explicit_ratings(ratings, books), n).select(
        "rank", "title", "est_ratings"
    )


def factor_title_neighbours(spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS, k: int = K) -> DataFrame:
    """Nearest popular titles in a learned ALS factor space."""
    store.work_root(spark)
    p = Popular(spark, data_dir, min_ratings, materialize=True)
    if p.matrix.limit(1).count() == 0:
        return spark.createDataFrame([], factors.NEIGHBOUR_SCHEMA)
    model, titles, _ = factors.fit_factors(p.matrix)
    learned = store.store_and_reload(spark, factors.title_factors(model, titles), _table_dir(spark, data_dir, f"title_factors_m{min_ratings}"))
    return factors.factor_neighbours(learned, k)


# ---------------------------------------------------------------- request monitoring


def request_daily_hit_rate(spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Per UTC day: requests, hits, fallbacks and blank titles."""
    matched = match_requests(spark, data_dir, min_ratings)
    (requests,) = _inputs(spark, data_dir, "lookup_requests")
    days = recommend.distinct_requests(requests).select(
        "request_id", F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / F.lit(86_400_000_000)).cast("int")).alias("day")
    )
    blank = F.col("title").isNull() | F.col("title").rlike(r"^\s*\z")
    return (
        matched.join(days, "request_id", "inner")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count(F.when(F.col("in_matrix"), F.lit(1))).alias("n_hits"),
            F.count(F.when(~F.col("in_matrix"), F.lit(1))).alias("n_fallbacks"),
            F.count(F.when(blank, F.lit(1))).alias("n_blank"),
        )
    )


def missed_request_titles(spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Requested titles that fail to match a popular title, with catalogue presence and count."""
    p = Popular(spark, data_dir, min_ratings)
    (requests,) = _inputs(spark, data_dir, "lookup_requests")
    missed = (
        recommend.distinct_requests(requests)
        .where(F.col("title").isNotNull() & (F.col("title") != F.lit("")))
        .join(p.popular.select("title"), "title", "left_anti")
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )
    listed = p.books.where(F.col("title").isNotNull()).select("title").distinct().withColumn("_listed", F.lit(True))
    return (
        missed.join(listed, "title", "left")
        .join(p.counts, "title", "left")
        .select(
            "title",
            "n_requests",
            F.coalesce(F.col("_listed"), F.lit(False)).alias("in_catalogue"),
            F.coalesce(F.col("n_ratings"), F.lit(0)).cast("bigint").alias("n_explicit"),
        )
    )
