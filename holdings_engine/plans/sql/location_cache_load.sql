SELECT City, State, Country, full_location, lat, lon FROM locations
