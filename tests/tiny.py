"""A tiny hand-checkable data set.

All rows are made up for the tests. User 5 has codes outside every table;
movies 10 and 40 share a title, 50 has an unlisted genre, 60 none, 70 is
never rated and 80 repeats a genre; user 9 and movie 99 are orphans; user 4
rates movie 30 twice, once without a score; one time is missing. In UTC,
951868800, 959817600, 967766400 and 975628800 are the first seconds of
March, June, September and December 2000.
"""

USERS_DAT = """1::F::18::4::01234
2::M::18::12::90001
3::M::25::7::00501
4::F::56::7::12345-6789
5::X::99::42::00000
"""

MOVIES_DAT = """10::Alder Road (1990)::Action|Comedy
20::Birch, The (1991)::Action
30::Café Nuit (1992)::Children's|Comedy
40::Alder Road (1990)::Action
50::Elm: Part II (1993)::Cookery
60::Fir (1994)::
70::Gorse (1995)::Western
80::Hazel (1996)::Drama|Drama
"""

RATINGS_DAT = """1::10::5::951868800
2::10::4::959817599
3::10::3::959817600
1::20::4::951868800
2::20::4::951868799
1::40::4::959817600
2::40::4::967766400
4::30::5::975628800
4::30::::975628800
9::30::4::951868800
5::50::2::951868800
3::60::1::
3::80::3::967766400
1::99::5::951868800
"""


def write_dat_folder(folder: str, encoding: str = "ISO-8859-1") -> None:
    """Write the three files as a delivery folder, movies in ``encoding``."""
    for name, text, enc in [
        ("users.dat", USERS_DAT, "utf-8"),
        ("movies.dat", MOVIES_DAT, encoding),
        ("ratings.dat", RATINGS_DAT, "utf-8"),
    ]:
        with open(f"{folder}/{name}", "w", encoding=enc, newline="\n") as f:
            f.write(text)
