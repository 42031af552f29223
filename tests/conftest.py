from __future__ import annotations

import pytest

from tests import shops
from tests.support import LOCAL_SETTINGS
from tillbook import build_session, read_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a DST time zone far from UTC to catch time-zone-dependent results."""
    settings = LOCAL_SETTINGS | {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> str:
    return shops.write_data_folder(
        tmp_path_factory.mktemp("worked"), shops.make_example_shop()
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    shop = shops.make_edge_case_shop()
    return shops.write_data_folder(
        tmp_path_factory.mktemp("awkward"), shop, shops.make_dirty_records(shop)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return shops.write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def shop_of(spark, tmp_path_factory):
    """Return a factory that builds a shop from per-table CSV. Omitted columns get valid defaults."""

    def build_shop(**tables: str):
        rows_by_table = {
            name: shops.parse_csv_rows(name, csv_text)
            for name, csv_text in tables.items()
        }
        return read_shop(
            spark,
            shops.write_data_folder(tmp_path_factory.mktemp("shop"), rows_by_table),
        )

    return build_shop
