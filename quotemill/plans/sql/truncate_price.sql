SELECT *, TRY_CAST(trunc(price) AS INTEGER) AS whole FROM ${parse_price}
