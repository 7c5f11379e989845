"""Allow or block web addresses: by rules where one fits, else by a classifier of their letters.

The classifier is a logistic regression on character n-grams of host and path,
hashed into a fixed number of weights. It learns from a small table of labelled
addresses, so that a new list is a matter of seconds.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.shared import map_batches

#: Invented addresses of sites that hold advertising, tracking, gambling, adult content, frauds or stolen goods.
BLOCKED_URLS = """
ads.example/click ad-server.example/banner/300 adtrack.example/pixel tracking-pixel.example/t.gif click-track.example/go
doubleads.example/serve popads.example/ads/12 track.mailer.example/open adnet.example/ads trackers.example/collect
casino.example/play online-casino.example/bonus royal-casino.example/slots casino-royal.example/win bigwin.example/jackpot
lucky-win.example/casino slots-jackpot.example/spin poker-room.example/poker freepoker.example/bonus roulette.example/play
bets.example/odds sport-bets.example/today bet-now.example/live free-spins.example/casino betting-tips.example/odds
win-cash.example/free free-bet.example/join bingo-jackpot.example/win lotto-win.example/ticket mybets.example/football
porn.example/video xxx-tube.example/watch sexcams.example/live hot-sex.example/chat adult-xxx.example/free escort-girls.example/city
cheap-pills.example/viagra viagra-online.example/buy cialis.example/order pills-shop.example/diet weightloss-pills.example/now
replica-watches.example/rolex fake-rolex.example/buy payday-loans.example/apply fast-loans.example/cash free-money.example/earn
crack-keygen.example/download warez.example/crack torrent-crack.example/movies free-iphone.example/win crypto-doubler.example/earn
spam.example/links link-farm.example/seo seo-spam.example/en/31 spam-links.example/de/900 www.farm-links.example/fr/77.html
m.casino-bonus.example/en/2210 win-casino.example/de/81/ blog.sexchat.example/es/640 pills-discount.example/fr/3302 cheap-viagra.example/en/9
spammers.example/en/4 adult-videos.example/en/612 adult.example/de/38 www.adultchat.example/fr/5090/ spam-network.example/es/27.html
adult-dating.example/join adult-zone.example/en/7 content-farm.example/seo/11 spam-blog.example/de/402 cheap-meds.example/pharma
www.ads-network.example/en/415.html track-ads.example/es/7001 m.bets-live.example/en/66/ freebets.example/fr/1290 cheap-loans.example/de/5.html
"""

#: Invented addresses of ordinary sites.
ALLOWED_URLS = """
news.example/world daily-news.example/politics city-times.example/2024/05/story gazette.example/sports/football
www.library.example/books/history archive.example/texts/12 university.example/research/physics school.example/teachers
blog.gardening.example/roses blog.example/2023/travel-notes m.recipes.example/soup/lentil kitchen.example/bread
docs.example/manual/install dev.example/python/tutorial wiki.example/science/chemistry museum.example/exhibitions
weather.example/forecast hospital.example/visitors health.example/flu/symptoms cinema.example/reviews/drama
music.example/albums/jazz theatre.example/programme bank.example/accounts insurance.example/claims cityhall.example/services
railway.example/timetable maps.example/city/bridge forum.example/thread/881 www.carpenter.example/tables
www.thornton.example/en/12 m.hartley.example/de/3417 ashworth.example/fr/95.html blog.tillman.example/es/7710 hollister.example/en/5521/
bremen.example/de/24 oslo.example/en/8802 www.lyon.example/fr/611/ m.sevilla.example/es/4039.html blog.whitby.example/en/307
river-trust.example/en/42 stone-bridge.example/de/1180 open-data.example/fr/6723 north-coast.example/en/958 tea-house.example/es/12
harbour.example/ships orchard.example/apples shipping.example/rates astronomy.example/stars physics.example/notes
law.example/cases/1999 parliament.example/debates poetry.example/sonnets history.example/rome birds.example/heron
farmers-market.example/en/14 alphabet.example/de/2093 pharmacy.example/opening-hours tracksuits.example/fr/830/ adobe-houses.example/clay
www.tinker.example/es/61.html threshold.example/en/4410 m.bother.example/en/77 then-and-now.example/de/350.html tiling.example/fr/9127
sports-club.example/members betty-baker.example/cakes winter.example/snow winery.example/grapes cashmere.example/wool freedom.example/essays
blog.mention.example/en/6 www.nation.example/en/8045/ station.example/es/290 that-shop.example/shoes m.tower.example/fr/18 thesis.example/en/903
essex.example/towns sussex.example/villages climate.example/data fishing.example/rivers adventure.example/hikes address-book.example/names
ruby.example/guides github.example/project/code store.example/products/chairs office.example/contact dentist.example/en/52.html
thatching.example/roofs brother.example/de/6178 feather.example/en/3320 www.heath.example/en/748/ therapy.example/fr/2051 m.leather.example/es/83
"""

_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.S)
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path of an address; both empty without a ``://``."""
    found = _URL.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


class Rules:
    """Verdicts for hosts, their subdomains and paths.

    A rule is a host and the beginning of a path, like ``example.org/en/``. Of those
    that fit, the longest wins; of equally long ones that with the longest host.
    """

    def __init__(self, allow: Iterable[str] = (), block: Iterable[str] = ()):
        self.paths: dict[str, list[tuple[str, str, str]]] = {}
        for verdict, rules in (("allow", allow), ("block", block)):
            for rule in rules:
                host, slash, path = rule.partition("/")
                self.paths.setdefault(host, []).append((slash + path, rule, verdict))

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The winning rule and its verdict, or None."""
        best = None
        while True:
            for start, rule, verdict in self.paths.get(host, ()):
                if path.startswith(start) and (best is None or len(rule) > len(best[0])):
                    best = rule, verdict
            _, dot, host = host.partition(".")
            if not dot:
                return best


def _grams(hosts: list[str], paths: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed n-grams of 3 to 5 bytes of each address: their address, bucket and value.

    Digits count alike. The values of a host have length 0.95 and those of a path 0.3,
    however long they are.
    """
    texts = [f"\x02{host}\x03{path}\x04".encode("utf-8", "surrogatepass") for host, path in zip(hosts, paths)]
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    data[(data >= 48) & (data <= 57)] = 48
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    in_path = np.cumsum(data == 3) > np.cumsum(data == 4)
    rows, found = [], []
    code = data + np.uint64(1) + (in_path.astype(np.uint64) << np.uint64(9))
    for size in range(2, 6):
        later = data[size - 1 :]
        code = code[: len(later)] * np.uint64(0x9E3779B97F4A7C15) + later + np.uint64(1)
        if size > 2:
            inside = owner[: len(later)] == owner[size - 1 :]
            rows.append((2 * owner + in_path)[: len(later)][inside])
            found.append((code[inside] ^ (code[inside] >> np.uint64(31))) % np.uint64(buckets))
    row, bucket = np.concatenate(rows), np.concatenate(found).astype(np.int64)
    pairs, counts = np.unique(row * buckets + bucket, return_counts=True)
    half, value = pairs // buckets, np.sqrt(counts)
    lengths = np.sqrt(np.bincount(half, counts, 2 * len(texts)))
    return half // 2, pairs % buckets, value / lengths[half] * np.where(half % 2, 0.3, 0.95)


@dataclass
class UrlModel:
    """Weights of the hashed n-grams."""

    weights: np.ndarray
    base: float

    def score(self, hosts: list[str], paths: list[str]) -> np.ndarray:
        """Probability that each address is one to block."""
        if not hosts:
            return np.zeros(0)
        row, bucket, value = _grams(hosts, paths, len(self.weights))
        total = self.base + np.bincount(row, value * self.weights[bucket], len(hosts))
        return 1 / (1 + np.exp(-total.clip(-30, 30)))


def learn_urls(
    blocked: Iterable[str] = BLOCKED_URLS.split(), allowed: Iterable[str] = ALLOWED_URLS.split(),
    buckets: int = 1 << 16, ridge: float = 1e-4, steps: int = 400,
) -> UrlModel:
    """Fit to addresses to block and to allow, with or without ``https://`` before them.

    The last label of each host teaches nothing, nor does a whole table of one kind.
    """
    urls = [(url, 1.0) for url in blocked] + [(url, 0.0) for url in allowed]
    truth = np.array([label for _, label in urls])
    if not 0 < truth.sum() < len(truth):
        return UrlModel(np.zeros(buckets), -1.0)
    parts = [split_url(url if "://" in url else f"https://{url}") for url, _ in urls]
    row, bucket, value = _grams([host.rpartition(".")[0] for host, _ in parts], [path for _, path in parts], buckets)
    # Both kinds weigh half, however many addresses each has.
    weigh = np.where(truth > 0, 0.5 / truth.mean(), 0.5 / (1 - truth.mean()))
    rate = 4 / weigh.max()
    weights, before, base, pace = np.zeros(buckets), np.zeros(buckets), 0.0, 1.0
    ahead = weights
    for _ in range(steps):
        total = base + np.bincount(row, value * ahead[bucket], len(truth))
        error = weigh * (1 / (1 + np.exp(-total)) - truth)
        slope = np.bincount(bucket, value * error[row], buckets) / len(truth) + ridge * ahead
        # Each address has about length one, so no direction is steeper than a quarter of its weight.
        weights, before = ahead - rate * slope / (1 + rate * ridge), weights
        base -= rate / 2 * float(error.mean())
        pace, last = (1 + np.sqrt(1 + 4 * pace**2)) / 2, pace
        ahead = weights + (last - 1) / pace * (weights - before)
    return UrlModel(weights, base)


def judge_urls(pages: DataFrame, rules: Rules, model: UrlModel) -> DataFrame:
    """Judge every row's ``url``: rows (page_id, host, path, rule, verdict, score).

    ``verdict`` is allow or block: that of ``rule`` or, where it is null as no rule
    fits, block from a score of 0.5 on. A null address and one without ``://`` have
    an empty host and path, which no rule fits and which are allowed. Repeated rows
    are judged alike; other columns are ignored and never read.
    """
    shared = pages.sparkSession.sparkContext.broadcast((rules, model))

    def judge(batch: dict) -> dict:
        rules, model = shared.value
        parts = [split_url(url) for url in batch["url"].to_pylist()]
        hosts, paths = [host for host, _ in parts], [path for _, path in parts]
        scores = np.where([bool(host or path) for host, path in parts], model.score([h.rpartition(".")[0] for h in hosts], paths), 0.0)
        found = [rules.find(host, path) or (None, "block" if score >= 0.5 else "allow") for (host, path), score in zip(parts, scores)]
        return {"page_id": batch["page_id"], "host": hosts, "path": paths, "rule": [rule for rule, _ in found],
                "verdict": [verdict for _, verdict in found], "score": scores}

    columns = [F.col("page_id").cast("long").alias("page_id"), "url"]
    return map_batches(pages.select(*columns), judge, "page_id long, host string, path string, rule string, verdict string, score double")
