SELECT case_id, weather_year, ts, resource, zone_no, kind, offer_mw, mw FROM accepted_offers
