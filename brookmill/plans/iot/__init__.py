"""Storeroom IoT sensors: the device table and the device reports upserted into it."""
