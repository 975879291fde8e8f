SELECT ts_code, f.name, f.industry, l.fullname, f.area, c.city, caps.close, caps.TMC, caps.CMV, f.list_date, i.ipo_date,
       n.ann_date, n.change_reason, l.act_name, l.act_ent_type, c.chairman, c.manager, c.business_scope, c.employees,
       c.introduction, c.main_business, f.total_assets, f.liquid_assets, f.bvps, f.pb, f.undp, f.profit_yoy,
       f.holder_num
FROM $screened_universe f
JOIN $market_caps caps USING (ts_code)
LEFT JOIN $latest_name_change n USING (ts_code)
LEFT JOIN (FROM $listing_feed QUALIFY row_id = max(row_id) OVER (PARTITION BY ts_code)) l USING (ts_code)
LEFT JOIN (FROM $ipo_feed QUALIFY row_id = max(row_id) OVER (PARTITION BY ts_code)) i USING (ts_code)
LEFT JOIN (FROM $company_feed QUALIFY row_id = max(row_id) OVER (PARTITION BY ts_code)) c USING (ts_code)
