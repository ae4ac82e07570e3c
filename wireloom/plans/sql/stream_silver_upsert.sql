{silver_refresh}
