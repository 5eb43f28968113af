"""A small hand-made hotel: six rooms and six registrations with known answers.

All names, documents and addresses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

REGISTRATION_SCHEMA = (
    "doc_key string, doc_type string, id bigint, body struct<client_id: bigint, card: struct<last_name: string, "
    "given_names: string, birth_date: string, gender: string, birth_place: string, document_type: string, "
    "document_number: int, issue_date: string, division_code: string, issued_by: string, address: string>, "
    "arrival_date: string, nights: int, services: array<string>, room_id: bigint>, received_at: timestamp"
)
ROOM_SCHEMA = "doc_key string, doc_type string, id bigint, body struct<description: string, cost_per_day: int>, received_at: timestamp"

ROOM_TEXTS = {
    1: (5000, "Мы рады предложить двухкомнатный люкс с балконом."),
    2: (4000, "Представительский люкс с рабочей зоной."),
    3: (1000, "Будем рады предложить тихий номер."),
    4: (2000, "Мы рады вам предложить семейный номер."),
    5: (3000, "РАД ПРЕДЛОЖИТЬ: номер с сейфом."),
    6: (1500, "Предложить рады стандартный номер."),
}
# client id: (arrival, nights, room)
STAYS = {
    1: ("30/12/2019", 3, 1),
    2: ("28/02/2020", 2, 2),
    3: ("01/01/2020", 2, 1),
    4: ("15/06/2022", 15, 3),
    5: ("10/07/2022", 4, 99),
    6: ("28/02/2020", 2, 2),
}
T0 = dt.datetime(2023, 1, 1, 12, 0, 0)


def card(i: int):
    # Made-up card, including an address with a comma, a quote and a line break.
    return (f"Фамилия{i}", "Имя Отчество", "1980-01-0" + str(i), "Мужской", "г. Город", "Паспорт", 1000 + i,
            "01/01/2010", "1234-5678", "Отделом", f'ул. "Тихая", д. {i},\nкв. {i}')


def registrations_rows():
    return [(f"c{i:031d}", "client", i, (i, card(i), a, n, ["Парковка", "Мини-бар"], r), T0)
            for i, (a, n, r) in STAYS.items()]


def rooms_rows():
    return [(f"r{i:031d}", "room", i, (text, price), T0) for i, (price, text) in ROOM_TEXTS.items()]


def write_hotel(spark: SparkSession, folder: str, registrations=None, rooms=None) -> str:
    """Write the hand-made tables as ``guest_registrations.parquet`` and ``hotel_rooms.parquet``."""
    spark.createDataFrame(registrations or registrations_rows(), REGISTRATION_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/guest_registrations.parquet")
    spark.createDataFrame(rooms or rooms_rows(), ROOM_SCHEMA).coalesce(1).write.parquet(f"{folder}/hotel_rooms.parquet")
    return folder
