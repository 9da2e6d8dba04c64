"""Personal data in less common writings. All values are made up for the tests."""

import datetime as dt
import ipaddress
import re

import pytest

from shelfmark.llm.feistel import Permuter
from shelfmark.llm.pseudonyms import pseudonymise

P = Permuter(b"key")


def new(text):
    changed, found = pseudonymise(text, P)
    assert found == 1 and changed != text
    return changed


def test_one_day_gets_one_new_day_in_every_writing():
    day = dt.datetime.strptime(new("1984-03-12"), "%Y-%m-%d")
    for text, form in (("12 March 1984", "%d %B %Y"), ("March 12, 1984", "%B %d, %Y"), ("12 Mar 1984", "%d %b %Y"),
                       ("12/03/1984", "%d/%m/%Y")):
        assert dt.datetime.strptime(new(text), form) == day
    assert new("Sept. 3, 1984")[:3] == dt.datetime.strptime(new("1984-09-03"), "%Y-%m-%d").strftime("%b")
    assert re.fullmatch(rf"born on the {day.day}(st|nd|rd|th) of {day:%B} {day.year}\.", new("born on the 12th of March 1984."))


def test_days_with_month_names_are_permuted_one_to_one():
    days = [dt.date(1984, 1, 1) + dt.timedelta(days=n) for n in range(366)]
    found = {dt.datetime.strptime(new(f"{d.day} {d:%B} {d.year}"), "%d %B %Y") for d in days}
    assert len(found) == 366


@pytest.mark.parametrize("text", ["2001:db8::ff00:42:8329", "2001:0DB8:0000:0000:0000:FF00:0042:8329"])
def test_writings_of_an_address_stay_linked(text):
    found = ipaddress.IPv6Address(new(f"from {text}").split()[1])
    assert found == ipaddress.IPv6Address(new("2001:db8:0:0:0:ff00:42:8329")) and found.exploded.startswith("2001:")


def test_security_numbers_with_blanks():
    assert new("no. 123 45 6789.")[4:-1] == new("123-45-6789").replace("-", " ")


@pytest.mark.parametrize("text", ["31 February 1984", "at 12:30:45", "std::map2::at", "1234:99", "5 123 45 6789 1", "000 12 3456",
                                  "May 1984", "2001:db8:::1", "12 Marching 1984"])
def test_lookalikes_stay(text):
    assert pseudonymise(text, P) == (text, 0)
