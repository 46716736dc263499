"""CSV exports loaded into the input tables.  All rows are made up for the test."""

from __future__ import annotations

from ratings_engine.plans import jobs
from ratings_engine.sources.exports import load_csv_exports

BOOKS = '''ISBN,Book-Title,Book-Author,Year-Of-Publication,Publisher,Image-URL-S,Image-URL-M,Image-URL-L
0000000001,"Alder, ""new""",Ames,1990,North,s,m,l
000000003X,Birch,Bell,DK,South,s,m,l
'''
USERS = '''User-ID,Location,Age
1,"a, b, c",20
2,"a, b, c",
'''
RATINGS = '''User-ID,ISBN,Book-Rating
1,0000000001,8
2,0000000001,0
1,000000003X,5
2,000000003X,many
'''


def test_jobs_run_on_loaded_exports(spark, tmp_path):
    for name, text in (("books", BOOKS), ("users", USERS), ("ratings", RATINGS)):
        (tmp_path / f"{name}.csv").write_text(text)
    load_csv_exports(spark, str(tmp_path), f"{tmp_path}/tables")
    found = [(r.title, r.n_ratings, r.avg_rating) for r in jobs.most_rated_titles(spark, f"{tmp_path}/tables").collect()]
    assert found == [('Alder, "new"', 2, 4.0), ("Birch", 1, 5.0)]
    assert {r.age for r in jobs.typed_users(spark, f"{tmp_path}/tables").collect()} == {20.0, None}
