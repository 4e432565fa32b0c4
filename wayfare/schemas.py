"""Declared schemas of the sixteen travel tables and of the raw feeds.

Each target table carries its column types, primary key, NOT NULL columns,
text length limits and foreign keys. The load jobs check rows against these
declarations before writing, because Parquet tables enforce none of them.
Tables are listed parents first, which is the order they must be loaded in.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    primary_key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)

    @property
    def struct(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)

    def decimal_columns(self) -> dict[str, str]:
        return {c: t for c, t in self.columns if t.startswith("decimal")}


def _fk(column: str, parent: str, parent_column: str | None = None) -> ForeignKey:
    return ForeignKey(column, parent, parent_column or column)


TABLES: dict[str, TableSpec] = {}


def _add(spec: TableSpec) -> None:
    TABLES[spec.name] = spec


_add(TableSpec(
    "all_reserve",
    (("reservation_id", "bigint"), ("pay_method", "string"), ("amount", "decimal(10,2)")),
    ("reservation_id",),
    lengths={"pay_method": 20},
))
_add(TableSpec(
    "guests",
    (("guest_id", "bigint"), ("username", "string"), ("first_name", "string"),
     ("last_name", "string"), ("age", "int"), ("gender", "string"),
     ("nationality", "string"), ("email", "string"), ("phone", "string")),
    ("guest_id",),
    not_null=("phone",),
    lengths={"username": 50, "first_name": 50, "last_name": 50, "gender": 10,
             "nationality": 50, "email": 100, "phone": 20},
))
_add(TableSpec(
    "hotels",
    (("hotel_id", "bigint"), ("name", "string"), ("address", "string"), ("city", "string"),
     ("state", "string"), ("country", "string"), ("zip_code", "string"), ("stars", "int")),
    ("hotel_id",),
    lengths={"name": 100, "address": 100, "city": 50, "state": 50, "country": 50,
             "zip_code": 10},
))
_add(TableSpec(
    "rooms",
    (("room_id", "bigint"), ("room_no", "int"), ("hotel_id", "bigint"),
     ("room_type", "string"), ("occupancy", "int")),
    ("room_id",),
    lengths={"room_type": 50},
    foreign_keys=(_fk("hotel_id", "hotels"),),
))
_add(TableSpec(
    "hotel_reservations",
    (("id", "bigint"), ("reservation_id", "bigint"), ("guest_id", "bigint"),
     ("room_id", "bigint"), ("date", "date"), ("nights", "int"), ("prices", "decimal(10,2)")),
    ("id",),
    not_null=("reservation_id",),
    foreign_keys=(_fk("guest_id", "guests"), _fk("room_id", "rooms"),
                  _fk("reservation_id", "all_reserve")),
))
_add(TableSpec(
    "hotel_reviews",
    (("hotel_id", "bigint"), ("guest_id", "bigint"), ("date", "timestamp_ntz"),
     ("reviews", "string"), ("rating_score", "decimal(2,1)")),
    ("hotel_id", "guest_id", "date"),
    foreign_keys=(_fk("hotel_id", "hotels"), _fk("guest_id", "guests")),
))
_add(TableSpec(
    "airline_company",
    (("airline_company_id", "bigint"), ("name", "string"), ("address", "string"),
     ("city", "string"), ("state", "string"), ("country", "string"), ("zip_code", "string")),
    ("airline_company_id",),
    lengths={"name": 100, "address": 100, "city": 50, "state": 50, "country": 50,
             "zip_code": 10},
))
_add(TableSpec(
    "planes",
    (("plane_id", "bigint"), ("plane_type", "string"), ("flying_num", "int"),
     ("passenger_num", "int"), ("airline_company_id", "bigint")),
    ("plane_id",),
    lengths={"plane_type": 50},
    foreign_keys=(_fk("airline_company_id", "airline_company"),),
))
_add(TableSpec(
    "flights",
    (("flight_id", "bigint"), ("flight_no", "string"), ("passenger_id", "bigint"),
     ("plane_id", "bigint"), ("departure", "string"), ("destination", "string"),
     ("date", "date"), ("take_off", "string"), ("landing", "string"), ("duration", "double")),
    ("flight_id",),
    lengths={"flight_no": 20, "departure": 100, "destination": 100},
    foreign_keys=(_fk("passenger_id", "guests", "guest_id"), _fk("plane_id", "planes")),
))
_add(TableSpec(
    "ticket_prices",
    (("ticket_id", "bigint"), ("reservation_id", "bigint"), ("flight_id", "bigint"),
     ("classes", "string"), ("prices", "decimal(10,2)")),
    ("ticket_id",),
    not_null=("reservation_id",),
    lengths={"classes": 50},
    foreign_keys=(_fk("flight_id", "flights"), _fk("reservation_id", "all_reserve")),
))
_add(TableSpec(
    "flight_reviews",
    (("flight_id", "bigint"), ("passenger_id", "bigint"), ("date", "date"),
     ("reviews", "string"), ("rating_score", "decimal(2,1)")),
    ("flight_id", "passenger_id", "date"),
    foreign_keys=(_fk("flight_id", "flights"), _fk("passenger_id", "guests", "guest_id")),
))
_add(TableSpec(
    "car_rental_companies",
    (("car_company_id", "bigint"), ("name", "string"), ("address", "string"),
     ("city", "string"), ("state", "string"), ("country", "string"), ("zip_code", "string")),
    ("car_company_id",),
    lengths={"name": 100, "address": 100, "city": 50, "state": 50, "country": 50,
             "zip_code": 10},
))
_add(TableSpec(
    "cars",
    (("car_id", "bigint"), ("car_company_id", "bigint"), ("year", "int"),
     ("manufacturer", "string"), ("model", "string"), ("condition", "string"),
     ("cylinders", "string"), ("fuel", "string"), ("odometer", "bigint"),
     ("paint_color", "string"), ("type", "string")),
    ("car_id",),
    lengths={c: 255 for c in ("manufacturer", "model", "condition", "cylinders", "fuel",
                              "paint_color", "type")},
    foreign_keys=(_fk("car_company_id", "car_rental_companies"),),
))
_add(TableSpec(
    "rent_reservations",
    (("id", "bigint"), ("reservation_id", "bigint"), ("guest_id", "bigint"),
     ("car_id", "bigint"), ("date", "date"), ("duration", "int"), ("prices", "decimal(10,2)")),
    ("id",),
    not_null=("reservation_id",),
    foreign_keys=(_fk("guest_id", "guests"), _fk("car_id", "cars"),
                  _fk("reservation_id", "all_reserve")),
))
_add(TableSpec(
    "rental_reviews",
    (("guest_id", "bigint"), ("car_id", "bigint"), ("date", "date"),
     ("reviews", "string"), ("rating_score", "int")),
    ("guest_id", "car_id", "date"),
    foreign_keys=(_fk("guest_id", "guests"),),
))
_add(TableSpec(
    "user_loyalty",
    (("guest_id", "bigint"), ("loyalty_group", "string"), ("activity", "decimal(10,2)")),
    ("guest_id",),
    lengths={"loyalty_group": 50},
    foreign_keys=(_fk("guest_id", "guests"),),
))

LOAD_ORDER: list[str] = list(TABLES)

# Raw feeds as they arrive, column order as in the source files.
VEHICLE_LISTINGS_DDL = (
    "id bigint, url string, region string, region_url string, price bigint, year int, "
    "manufacturer string, model string, condition string, cylinders string, fuel string, "
    "odometer bigint, title_status string, transmission string, VIN string, drive string, "
    "size string, type string, paint_color string, image_url string, description string, "
    "county string, state string, lat double, long double, posting_date string"
)
HOTEL_REVIEW_FEED_DDL = (
    "id bigint, date_added string, address string, categories string, city string, "
    "country string, latitude double, longitude double, name string, postal_code string, "
    "province string, reviews_date string, reviews_date_seen string, reviews_rating double, "
    "reviews_text string, reviews_title string, reviews_user_city string, "
    "reviews_username string"
)

# The eleven listing columns a car keeps.
CAR_COLUMNS = ("id", "state", "year", "manufacturer", "model", "condition", "cylinders",
               "fuel", "odometer", "paint_color", "type")
