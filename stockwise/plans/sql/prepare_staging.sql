SELECT SalesOrder,
    SalesOrderType,
    SalesOrganization,
    DistributionChannel,
    OrganizationDivision,
    SoldToParty,
    epoch_ms(TRY_CAST(regexp_extract(CreationDate, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) AS CreationDate,
    epoch_ms(TRY_CAST(regexp_extract(LastChangeDateTime, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) AS LastChangeDateTime,
    epoch_ms(TRY_CAST(regexp_extract(RequestedDeliveryDate, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) AS RequestedDeliveryDate,
    OverallSDProcessStatus,
    OverallTotalDeliveryStatus,
    TotalNetAmount,
    TransactionCurrency
FROM sales_orders
