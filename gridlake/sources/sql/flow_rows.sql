SELECT * REPLACE (
    make_timestamp(epoch_us(datetime)) AS datetime,
    make_timestamp(epoch_us(updatedAt)) AS updatedAt,
    make_timestamp(epoch_us(ingestion_timestamp)) AS ingestion_timestamp)
FROM flow_readings
