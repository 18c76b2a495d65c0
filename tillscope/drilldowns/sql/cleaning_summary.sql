SELECT table_name,
       n_rows AS n_raw,
       (SELECT count(*) FROM clean_sources WHERE source = table_name) AS n_clean,
       if(table_name = 'oil_prices',
          (SELECT count(dcoilwtico) FROM clean_oil) - (SELECT count(dcoilwtico) FROM oil_prices), 0) AS n_filled
FROM source_shapes
