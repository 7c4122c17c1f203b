SELECT SalesOrder,
    SalesOrderType,
    SalesOrganization,
    DistributionChannel,
    OrganizationDivision,
    SoldToParty,
    CreationDate,
    LastChangeDateTime,
    RequestedDeliveryDate,
    OverallSDProcessStatus,
    OverallTotalDeliveryStatus,
    TotalNetAmount,
    TransactionCurrency,
    "__metadata".id AS "__metadata.id",
    "__metadata".uri AS "__metadata.uri",
    "__metadata"."type" AS "__metadata.type",
    to_Item.__deferred.uri AS "to_Item.__deferred.uri"
FROM sales_orders
