"""A small hand-built order-line table and catalogue covering the edge cases.

An empty cell is null.  Product P8 occurs twice in the catalogue, PX is not in it and
o27 has no product; P6 has an unknown spelling of a status and a null status.
"""

from pyspark.sql import SparkSession

from tezgah import schemas

LINES = """\
o01,P1,2023-01-01T09:00:00,10.0,Ankara,Created
o02,P1,2023-01-01T10:00:00,10.0,Ankara,Created
o03,P1,2023-01-02T09:00:00,12.0,İzmir,Created
o04,P1,2023-01-03T09:00:00,99.0,İzmir,Cancelled
o05,P1,2023-01-04T09:00:00,12.0,Ankara,Created
o06,P1,2023-01-10T09:00:00,11.0,Ankara,Created
o07,P1,2023-02-01T09:00:00,11.0,İzmir,Created
o08,P1,2023-03-01T09:00:00,11.0,Ankara,Created
o09,P1,2023-03-01T18:00:00,15.5,İzmir,Created
o10,P1,2023-03-05T09:00:00,10.0,İzmir,Returned
o11,P2,2023-01-01T09:00:00,20.0,Bursa,Created
o12,P2,2023-01-02T09:00:00,20.0,Adana,Cancelled
o13,P2,2023-01-03T09:00:00,25.0,Adana,Returned
o14,P3,2023-01-01T09:00:00,30.0,Bursa,Cancelled
o16,P4,2023-01-01T09:00:00,6.0,Adana,Created
o15,P4,2023-01-01T09:00:00,8.0,Van,Created
o17,P5,2023-01-01T09:00:00,5.0,,Created
o18,P5,2023-01-02T09:00:00,,,Created
o19,P5,2023-01-03T09:00:00,7.0,Konya,Created
o20,P6,2023-01-01T09:00:00,4.0,Konya,created
o21,P6,2023-01-02T09:00:00,4.0,Konya,
o22,P7,,,Konya,Created
o23,P8,2023-01-01T09:00:00,3.0,Van,Created
o24,P9,2023-01-01T09:00:00,2.0,Van,Created
o25,P9,,1.0,,Created
o26,PX,2023-01-01T09:00:00,9.0,Van,Created
o27,,2023-01-01T09:00:00,9.0,Van,Created
"""

PRODUCTS = """\
P0,b0,c0,never ordered
P1,b1,c1,six selling days
P2,b1,c1,negative net
P3,b1,c2,only cancelled
P4,b2,c2,tied timestamp and location
P5,b2,c2,null price and location
P6,b2,c3,unknown status
P7,b3,c3,only a null date and price
P8,b3,c3,duplicate key
P8,b4,c3,duplicate key
P9,b4,c4,null date sorts first
"""


def _cell(value: str):
    return value if value != "" else None


def order_lines(spark: SparkSession):
    rows = []
    for line in LINES.splitlines():
        order_id, product_id, order_date, price, location, status = line.split(",")
        rows.append(
            (
                "c1",
                _cell(location),
                "s1",
                _cell(order_date),
                order_id,
                float(price) if price else None,
                _cell(product_id),
                _cell(status),
            )
        )
    return spark.createDataFrame(rows, schemas.ORDER_LINES)


def products(spark: SparkSession):
    rows = [tuple(_cell(v) for v in line.split(",")) for line in PRODUCTS.splitlines()]
    return spark.createDataFrame(rows, schemas.PRODUCTS)
