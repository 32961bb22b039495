SELECT row_id, coalesce(Longname, Symbol, '') || ' (' || coalesce(Symbol, '') || ')' AS name_label,
       'Sector: ' || coalesce(Sector, '') || ' | Industry: ' || coalesce(Industry, '') AS sector_label,
       'Headquarters: ' || coalesce(City, '') || ', ' || coalesce(State, '') || ', ' || coalesce(Country, '') AS hq_label FROM holdings
