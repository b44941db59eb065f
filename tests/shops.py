"""Small clickstream test datasets. All users, addresses and malformed values are synthetic."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clickmart.feeds import BROWSER, DEVICE, GEO, LOCATION, ZERO_UUID, Feed
from clickmart.sources.inputs import SCHEMAS
from tests import exports

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def uid(number: int) -> str:
    return f"00000000-0000-4000-8000-{number:012d}"


def at(text: str) -> datetime:
    """Parse a "day hour:minute" string as a timestamp in January 2025."""
    return datetime.fromisoformat(f"2025-01-{text}")


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, SCHEMAS[table].split(","))
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(
        f".{path.name}"
    )  # Hidden so that a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(fields)), temp_path)
    temp_path.rename(path)


class Shop:
    """Builder for the input tables of a data directory. Insertion order defines arrival order."""

    def __init__(self):
        self.tables = defaultdict(list)

    def add(self, feed: Feed, load: int = 1, **columns) -> dict:
        rows = self.tables[feed.name]
        rows.append({**columns, "load_id": load, "row_seq": len(rows) + 1})
        return rows[-1]

    def view(
        self,
        event,
        click,
        time,
        path,
        browser="Chrome",
        source=None,
        campaign=None,
        load=1,
    ) -> None:
        self.add(
            BROWSER,
            load,
            event_id=uid(event),
            click_id=uid(click),
            event_timestamp=time,
            browser_name=browser,
        )
        self.add(
            LOCATION,
            load,
            event_id=uid(event),
            page_url_path=path,
            utm_source=source,
            utm_campaign=campaign,
        )

    def visit(
        self,
        click: int,
        user: str,
        start: datetime,
        *paths: str,
        source: str | None = None,
    ) -> None:
        """Add a click with a device row and one page view per path, one minute apart."""
        self.add(DEVICE, click_id=uid(click), user_custom_id=user, device_type="Mobile")
        for step, path in enumerate(paths):
            self.view(
                len(self.tables[BROWSER.name]) + 1,
                click,
                start + timedelta(minutes=step),
                path,
                source=source,
            )

    def write(self, data_dir: Path) -> str:
        for table in SCHEMAS:
            write_table(data_dir / f"{table}.parquet", table, self.tables[table])
        return str(data_dir)

    def land(self, data_dir: Path, part: int, num_parts: int) -> str:
        """Write one of `num_parts` files per table. Rows are split randomly, so versions arrive out of order."""
        for table in SCHEMAS:
            rows = random.Random(table).sample(
                self.tables[table], len(self.tables[table])
            )
            write_table(
                data_dir / f"{table}.parquet" / f"{part}.parquet",
                table,
                rows[part::num_parts],
            )
        return str(data_dir)


def make_golden_shop() -> Shop:
    """Build a five-click dataset that is small enough to verify every mart by hand."""
    shop = Shop()
    spring = ("search", "spring")
    promo = ("mail", "promo")
    brand = ("ads", "brand")
    views = [
        (1, "06 10:00", "/home", "Chrome", spring),
        (1, "06 10:10", "/product_a", "Chrome", spring),
        (1, "06 10:59:59", "/product_b", "Chrome", spring),
        (1, "06 11:00", "/cart", "Chrome", spring),
        (1, "06 11:05", "/payment", "Chrome", spring),
        (1, "06 11:10", "/confirmation", "Chrome", promo),
        (2, "06 11:20", "/product_a", "Firefox", promo),
        (2, "06 11:25", "/confirmation", "Firefox", promo),
        (2, "06 11:30", "/confirmation", "Firefox", promo),
        (2, "06 12:00", "/products", "Firefox", promo),
        (3, "07 09:00", "/product_a", "Chrome", spring),
        (3, "07 09:05", "/confirmation", "Chrome", spring),
        (4, "06 12:15", "/product_b", "Safari", brand),
        (4, "06 13:00", "/about", "Safari", brand),
        (5, "06 12:30", "/product_b", "Safari", brand),
        (5, "06 12:35", "/confirmation", "Safari", brand),
    ]
    for event, (click, time, path, browser, utm_tags) in enumerate(views, 1):
        shop.view(event, click, at(time), path, browser, *utm_tags)
    shop.add(
        BROWSER,
        event_id=uid(17),
        click_id=uid(4),
        event_timestamp=at("06 14:00"),
        browser_name="Safari",
    )
    shop.add(
        LOCATION,
        event_id=uid(18),
        page_url_path="/confirmation",
        utm_source="ads",
        utm_campaign="brand",
    )

    devices = {
        1: ("u1", "Mobile", "Android", "Android 14"),
        2: ("u2", "Computer", "Linux", "Debian 12"),
        3: ("u1", "Mobile", "Android", "Android 14"),
        4: ("u3", "Mobile", "iOS", "iOS 17"),
    }
    for click, (user, device_type, os_name, os) in devices.items():
        shop.add(
            DEVICE,
            click_id=uid(click),
            user_custom_id=user,
            device_type=device_type,
            os_name=os_name,
            os=os,
        )
    for click, region in {1: "North", 2: "South", 4: "North", 5: "South"}.items():
        shop.add(GEO, click_id=uid(click), geo_region_name=region)
    shop.tables["load_runs"].append({"load_id": 1, "loaded_at": at("08 06:00")})
    return shop


_FUNNEL_PATHS = ["/home", "/cart", "/payment", "/confirmation"] * 5
_PRODUCT_PATHS = [
    f"/product_{name}" for name in [*"abcdefghijkl", "ab", "a/product_b", "", "￮", "🌱"]
]
_COORDINATES = ["55.75", "-0.5", "-0", "90", "90.001", "-90", "180.0", "-180.5", "055"]
_COORDINATES += ["55,75", "NaN", "1e1", "5\n", "5."]
_ZONES = [
    "Europe/Berlin",
    "America/New_York",
    "Australia/Adelaide",
    "UTC",
    "UTC+3",
    "europe/berlin",
    "No/Where",
]
_MESSY_VALUES = {
    "browser_name": ["Chrome", "Chrome", "Safari", "Chrome ", "Браузер"],
    "page_url_path": [
        *_FUNNEL_PATHS,
        *_PRODUCT_PATHS,
        "/products",
        "/Product_a",
        "/cart ",
        "/confirmation/",
        "/a\nb",
    ],
    "referer_url": [
        "https://www.Search.example/?q=a@b",
        "HTTP://a:b@c@Forum.example:8080#top",
        "https://Ünï.example:",
        "https://host.example:80:90/",
        "https://host.example:80\n",
        "https://",
        " https://late.example",
        "app://reader.example",
    ],
    "utm_source": ["search", "search", "mail", "Mail", "ads", "рассылка"],
    "device_type": ["Mobile", "Computer"],
    "device_is_mobile": [True, False],
    "user_custom_id": ["guest"] * 20
    + [" ", *(f"user{number}" for number in range(40))],
    "user_domain_id": [
        ZERO_UUID,
        *(f"ABCDEF00-0000-4000-8000-{number:012d}" for number in range(150)),
    ],
    "geo_latitude": _COORDINATES,
    "geo_longitude": _COORDINATES,
    "geo_timezone": _ZONES,
}

# Gaps between page views, including ties and values on both sides of the report thresholds.
_EVENT_GAPS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0.25, 1, 59.75, 60, 300, 1800, 1800.000001, 7 * 86400)
]


def make_messy_shop(seed: int, num_clicks: int = 150) -> Shop:
    """Generate data with nulls, duplicates, updates, ties, bots, missing rows, unregistered loads and dirty strings."""
    rng, shop = random.Random(seed), Shop()
    load_ids = [2, 3, 5, 10]

    def sample_value(name: str):
        return rng.choice(_MESSY_VALUES.get(name, ["x", "X", "y y", ""]))

    def add_versions(feed: Feed, updates: dict, **columns) -> None:
        row = {name: sample_value(name) for name in feed.columns} | columns
        for _ in range(rng.choices([0, 1, 2, 4], [1, 14, 3, 1])[0]):
            version = {
                name: None if rng.random() < 0.02 else value
                for name, value in row.items()
            }
            if version[feed.key] and rng.random() < 0.2:
                version[feed.key] = version[feed.key].upper()
            added_row = shop.add(feed, rng.choice(load_ids), **version)
            if rng.random() < 0.05:
                shop.tables[feed.name].append(added_row)
            if rng.random() < 0.5:
                name = rng.choice(list(updates))
                row[name], updates[name] = updates[name], row[name]

    def generate_id() -> str:
        return f"{rng.getrandbits(32):08x}-abcd-4000-8000-000000000000"

    click_ids = [ZERO_UUID, *(generate_id() for _ in range(num_clicks))]
    edge_case_times = [
        datetime(1970, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime(2025, 3, 9, 2, 30),
    ]
    for index, click_id in enumerate(click_ids):
        is_bot = index == 1
        is_scraper = index in (2, 3, 4)
        time = datetime(2025, 3, 9, 1, 59, 30) + timedelta(
            days=rng.choice([0, 1, 7, 21, 30, 31, 37, 44])
        )
        time += timedelta(hours=rng.choice([0, 0, 5, 22]))
        for _ in range(
            2 * num_clicks if is_bot else 40 if is_scraper else rng.randint(1, 9)
        ):
            time += (
                timedelta(seconds=rng.choice([0, 1.5, 3]))
                if is_scraper
                else rng.choice(_EVENT_GAPS)
            )
            event_id = generate_id()
            browser_updates = {
                "click_id": rng.choice(click_ids),
                "event_timestamp": rng.choice(edge_case_times),
            }
            add_versions(
                BROWSER,
                browser_updates,
                event_id=event_id,
                click_id=click_id,
                event_timestamp=time,
            )
            add_versions(
                LOCATION,
                {c: sample_value(c) for c in ("page_url_path", "utm_source")},
                event_id=event_id,
            )
        add_versions(
            DEVICE,
            {c: sample_value(c) for c in ("user_custom_id", "os")},
            click_id=click_id,
        )
        add_versions(GEO, {"geo_region_name": None}, click_id=click_id)

    for load in (11, 2, 3, 10):
        shop.tables["load_runs"].append(
            {
                "load_id": load,
                "loaded_at": datetime(2025, 3, load + 7, 2, 30, 15, 999_999),
            }
        )
    shop.tables["export_lines"] = exports.make_messy_lines()
    shop.tables["bucket_objects"] = [
        {"object_key": key, "modified_at": at("09 00:00"), "content": content}
        for key, content in exports.make_messy_bucket().items()
    ]
    return shop
