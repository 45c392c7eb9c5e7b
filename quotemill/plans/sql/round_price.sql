SELECT *, TRY_CAST(round(price) AS INTEGER) AS whole FROM ${parse_price}
