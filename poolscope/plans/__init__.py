"""End-to-end jobs over DataFrames: catalogs, investors, TVL, pricing, farms, contracts, loaders."""
