SELECT ts_code, name, industry, area FROM $screened_universe
